"""All keys, tokens and credentials here are made up for the tests."""
import base64
import hashlib
import json
import random

from tests.llm.helpers import documents
from tripflow.llm import jobs, secret_scan
from tripflow.llm.secret_scan import secret_spans


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    if size < 0x80:
        return bytes([tag, size]) + content
    width = (size.bit_length() + 7) // 8
    return bytes([tag, 0x80 | width]) + size.to_bytes(width, "big") + content


def rsa_key(seed: int, size: int = 64) -> bytes:
    draw = random.Random(seed)
    return der(0x30, der(2, b"\0") + b"".join(der(2, b"\1" + draw.randbytes(size))
                                              for _ in range(8)))


def ssh_key() -> bytes:
    def text(part: bytes) -> bytes:
        return len(part).to_bytes(4, "big") + part
    return (secret_scan.SSH_MAGIC + text(b"none") + text(b"none") + text(b"")
            + (1).to_bytes(4, "big") + text(b"p" * 51) + text(b"k" * 140))


def token(header: dict, payload: object = None) -> str:
    parts = [base64.urlsafe_b64encode(json.dumps(p).encode()).decode().rstrip("=")
             for p in (header, payload if payload is not None else {"sub": "nobody"})]
    return ".".join([*parts, "c2lnbmF0dXJl"])


def found(text: str, kind: str) -> list[str]:
    return [text[start:end] for name, start, end in secret_spans(text) if name == kind]


def test_spelled_kinds():
    text = ('é Password: "abcdef" api-key=zzzzzzz APIKEY=short TOKEN=ab1234 '
            "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15 + " " + "0af" * 8 + " " + "0af" * 7)
    assert found(text, "assign") == ['Password: "abcdef', "TOKEN=ab1234"]
    assert found(text, "access") == ["AKIA" + "Q" * 16]
    assert found(text, "hex") == ["0af" * 8]
    # The Kelvin sign is no k and the long s is no s.
    assert found("toKen=abcdef paſſword=abcdef", "assign") == []


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """The spelled kinds, found by walking over the text one character at a time."""
    small, capitals, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    lowered = "".join(c.lower() if c in capitals else c for c in text)

    def run(at: int, allowed: str) -> int:
        while at < len(text) and text[at] in allowed:
            at += 1
        return at

    def assignment(at: int) -> tuple[int, int] | None:
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if lowered.startswith(name, at):
                at += len(name)
                at = run(at + (text[at:at + 1] in ("'", '"')), " ")
                if text[at:at + 1] not in (":", "="):
                    return None
                at = run(at + 1, " ")
                at += text[at:at + 1] in ("'", '"')
                end = run(at, small + capitals + digits + "+/_.=-")
                return (at, end) if end > at else None
        return None

    def access(at: int) -> tuple[int, int] | None:
        end = run(at + 4, capitals + digits)
        return (at, end) if text.startswith("AKIA", at) and end > at + 4 else None

    def digits_and_letters(at: int) -> tuple[int, int] | None:
        end = run(at, digits + "abcdef")
        return (at, end) if end > at else None

    spans = []
    for kind, match, least in (("assign", assignment, 6), ("access", access, 20),
                               ("hex", digits_and_letters, 24)):
        at = 0
        while at < len(text):
            if value := match(at):
                if value[1] - value[0] >= least:
                    spans.append((kind, at, value[1]))
                at = value[1]
            else:
                at += 1
    return sorted(spans, key=lambda span: (span[1], secret_scan.KINDS.index(span[0])))


def test_spelled_kinds_equal_a_walk_over_random_texts():
    pieces = ["password", "PassWD", "secret", "Token", "api_key", "APIKEY", "api", '"', "'", " ", "  ",
              "=", ":", "abc", "123456", "-._/+", "AKIA", "QWERTY12", "0af9c", "0123456789abcdef",
              "\u00e9", "\u212a", "\n", "\t"]
    draw = random.Random(12)
    seen = set()
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 14)))
        spelled = [s for s in secret_spans(text) if s[0] in ("assign", "access", "hex")]
        assert spelled == plain_spans(text), text
        seen.update(kind for kind, _, _ in spelled)
    assert seen == {"assign", "access", "hex"}


def test_a_short_value_uses_up_its_text():
    assert found('secret=token"=abcdefgh', "assign") == []


def test_keys_are_confirmed_by_their_lengths():
    for size in (62, 63, 64):   # every length of the last base64 group
        key = rsa_key(1, size)
        text = base64.b64encode(key).decode()
        wrapped = "\n".join(text[i:i + 64] for i in range(0, len(text), 64))
        for shown in (text, wrapped):
            assert found(f"x {shown}\nand more", "der") == [shown]
        assert found(f"x {key.hex()} y", "der") == [key.hex()]
        spoiled = bytes([key[0], key[1], key[2], key[3] ^ 1, *key[4:]])
        assert found(base64.b64encode(spoiled).decode(), "der") == []
    curve = der(0x30, der(2, b"\1") + der(4, b"s" * 32))
    wrapped_key = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x86")) + der(4, curve))
    for key in (curve, wrapped_key):
        assert len(found(base64.b64encode(key).decode(), "der")) == 1
    shown = base64.b64encode(ssh_key()).decode()
    assert found(f"<{shown}>", "ssh") == [shown]
    assert found(base64.b64encode(ssh_key()[:-9]).decode(), "ssh") == []


def test_keys_in_json_and_yaml():
    for size in (62, 63, 64):
        text = base64.b64encode(rsa_key(2, size)).decode()
        lines = [text[i:i + 64] for i in range(0, len(text), 64)]
        for gap in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t", "\\n  "):
            shown = gap.join(lines)
            for after in (gap + "-----END", gap + "and more", '"'):
                assert found(f"-----BEGIN PRIVATE KEY-----{gap}{shown}{after}", "der") == [shown]
    # Other long lines just before a key do not hide it.
    for other in ("x" * 64, "M" * 64, base64.b64encode(b"0\x82\1\0\2" + b"x" * 43).decode()):
        assert found(f"{other}\n  {shown}", "der") == [shown]
    text = base64.b64encode(ssh_key()).decode()
    shown = "\\n".join(text[i:i + 70] for i in range(0, len(text), 70))
    assert found(f'"\\n{shown}\\n"', "ssh") == [shown]


def test_keys_encoded_once_more():
    body = base64.b64encode(ssh_key()).decode()
    lines = "\n".join(body[i:i + 70] for i in range(0, len(body), 70))
    pem = f"-----BEGIN OPENSSH PRIVATE KEY-----\n{lines}\n-----END OPENSSH PRIVATE KEY-----\n"
    shown = base64.b64encode(pem.encode()).decode()
    assert found(f"data: {shown}\n", "ssh") == [shown]
    other = base64.b64encode(pem.replace(body[:8], "AAAAAAAA").encode()).decode()
    assert found(f"data: {other}\n", "ssh") == []


def test_tokens_are_confirmed_by_their_header():
    good = token({"alg": "HS256", "typ": "JWT"})
    assert found(f"Bearer {good}, ok", "token") == [good]
    assert found(token({"typ": "JWT"}), "token") == []
    assert found(token({"alg": "HS256"}, [1]), "token") == []
    assert found("documentation.example.organisation", "token") == []


def test_every_document_has_a_row(spark):
    texts = [None, "", "secret=abcdefg " * 2, "M" * 200_000, "a.b" * 50_000, "secret=abcdefg " * 2]
    rows = {r.doc_id: [tuple(s) for s in r.spans]
            for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert rows == {i: secret_spans(t or "") for i, t in enumerate(texts)}
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []


def test_job_lists_and_digests(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in
             spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = jobs.secret_spans(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = secret_spans(texts[r.doc_id])
        shown = [":".join(map(str, s)) for s in spans]
        base = [s for s in shown if s.split(":")[0] in ("assign", "access", "hex")]
        assert r.spans == ",".join(shown)
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len(base)

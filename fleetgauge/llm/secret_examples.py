"""Synthetic training examples for the secret tagger, for corpora with no labelled secrets.

Randomly generated credentials in common formats and harmless look-alikes are inserted into corpus
excerpts, so the tagger also learns what the corpus's ordinary text looks like. All values are synthetic.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from fleetgauge.llm.secret_tagger import Example

# In a template, <name n> or <name n-m> expands to that many random characters from the named alphabet.
_ALPHABETS = {
    "digit": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "caps": string.ascii_uppercase + string.digits,
    "small": string.ascii_lowercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
}
# Well-known key and token formats, which are secrets regardless of context.
_API_KEY_TEMPLATES = (
    "AKIA<caps 16>",
    "ghp_<mixed 36>",
    "sk-<mixed 32-48>",
    "sk_live_<mixed 24>",
    "xoxb-<digit 12>-<mixed 24>",
    "AIza<url64 35>",
    "eyJ<mixed 17-33>.eyJ<mixed 24-40>.<url64 43>",
)
# Ambiguous values: whether they are secrets depends on the name they are assigned to.
_DIGEST_TEMPLATES = (
    "<hex 32>",
    "<hex 40>",
    "<hex 16-64>",
    "<HEX 32-40>",
    "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
)
_PASSWORD_TEMPLATES = (
    "<mixed 8-16>",
    "<mixed 16-48>",
    "<small 10-32>",
    "<base64 40>",
    "<base64 22>==",
    "<upper 1><lower 4-8><digit 2-4>",
    "<lower 5-8><digit 1-4>",
)
_NON_SECRET_TEMPLATES = (
    "<digit 1-6>",
    "<digit 16>",
    "<digit 1>.<digit 1-2>.<digit 1-2>",
    "<digit 2-3>.<digit 1-3>.<digit 1-3>.<digit 1-3>",
    "20<digit 2>-<digit 2>-<digit 2>T<digit 2>:<digit 2>Z",
    "+1 (<digit 3>) 555-<digit 4>",
    "<lower 3-9>.<digit 2>@<lower 4><digit 1>.example.com",
    "https://example.org/<lower 3-9>/<small 4-12>.html",
    "/usr/<lower 3-6>/<lower 4-9>_<digit 1-2>.txt",
    "<lower 3-7><upper 1><lower 3-8><upper 1><lower 3-8>",
    "<upper 2-6>-<digit 1-4>",
)
_PLACEHOLDERS = (
    "null",
    "None",
    "true",
    "${<upper 5-9>}",
    "os.environ",
    "self.<lower 3-8>",
    "get_<lower 3-8>()",
    "***",
)
_SECRET_NAMES = (
    *(
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "db_password",
        "secret",
        "client_secret",
        "secret_key",
    ),
    *(
        "token",
        "auth_token",
        "accessToken",
        "api_key",
        "apikey",
        "private_key",
        "credentials",
    ),
)
_NON_SECRET_NAMES = (
    "id",
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "uuid",
    "request_id",
    "version",
    "path",
    "user",
)
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{} = {}",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "the {} is {}",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "postgres://admin:{}@db.example.com/app",
)
_FALLBACK_PROSE = "Keep the secret, change your password often, and hand the token to the next player."


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` short labelled examples, a mix of prose and config. ``excerpts`` must not contain secrets."""
    rng = random.Random(seed)
    prose = [*filter(None, map(str.split, excerpts)), _FALLBACK_PROSE.split()]
    examples = []
    for _ in range(count):
        is_prose = rng.random() < 0.6
        text = ""
        secret_spans = []
        for _ in range(1 if is_prose else rng.randint(1, 3)):
            prefix, value, suffix, is_secret = _generate_snippet(rng)
            if is_prose:
                words = rng.choice(prose)
                insert_index = rng.randint(0, len(words))
                prefix = " ".join([*words[:insert_index], prefix])
                suffix = " ".join([suffix, *words[insert_index:]])
            if is_secret:
                secret_spans.append((len(text + prefix), len(text + prefix + value)))
            text += f"{prefix}{value}{suffix}\n"
        examples.append(Example(text, secret_spans))
    return examples


def _generate_snippet(rng: random.Random) -> tuple[str, str, str, bool]:
    """Generate a random value in context, returned as ``(prefix, value, suffix, is_secret)``."""
    names, value_templates, is_secret = rng.choice(
        [
            (_SECRET_NAMES, _PASSWORD_TEMPLATES, True),
            (_SECRET_NAMES, _DIGEST_TEMPLATES + _PASSWORD_TEMPLATES, True),
            (_SECRET_NAMES + _NON_SECRET_NAMES, _API_KEY_TEMPLATES, True),
            ((), _API_KEY_TEMPLATES, True),
            (_SECRET_NAMES, _PLACEHOLDERS, False),
            (_NON_SECRET_NAMES, _DIGEST_TEMPLATES, False),
            (_NON_SECRET_NAMES, _NON_SECRET_TEMPLATES, False),
            ((), _NON_SECRET_TEMPLATES + _DIGEST_TEMPLATES + _SECRET_NAMES, False),
        ]
    )
    if not names:
        context_template = rng.choice(["{}", "{}", "{}.", "{},", "({})"])
    elif is_secret and rng.random() < 0.15:
        context_template = rng.choice(_SECRET_CONTEXT_TEMPLATES)
    else:
        name = rng.choice([str, str, str.upper, str.capitalize])(rng.choice(names))
        context_template = rng.choice(_ASSIGNMENT_TEMPLATES).format(name, "{}")

    def expand_field(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    prefix, suffix = context_template.split("{}")
    return (
        prefix,
        re.sub(r"<(\w+) (\d+)-?(\d+)?>", expand_field, rng.choice(value_templates)),
        suffix,
        is_secret,
    )

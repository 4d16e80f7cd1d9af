"""Synthetic labelled findings for training the secret detector on formats that have no reviewed examples.

All values are generated at random from templates. In a template, ``{alphabet:low-high}`` expands to
``low`` to ``high`` characters from that alphabet, and ``{word}`` or ``{Word}`` to a pronounceable word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from mastwatch.llm.secret_candidates import find_suspicious_strings

_ALPHABETS = {
    "digits": string.digits,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "letters": string.ascii_lowercase,
    "LETTERS": string.ascii_uppercase,
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "mixed": string.ascii_letters + string.digits + "!#$%&*?",
}
# Credentials that are identifiable by format alone, regardless of context.
_CREDENTIAL_TEMPLATES = (
    "ghp_{alnum:36-36}",
    "github_pat_{alnum:22-22}_{alnum:59-59}",
    "glpat-{url64:20-20}",
    "sk_live_{alnum:24-34}",
    "sk-{alnum:32-48}",
    "xoxb-{digits:11-13}-{digits:11-13}-{alnum:24-24}",
    "AIza{url64:35-35}",
    "AKIA{upper:16-16}",
    "ASIA{upper:16-16}",
    "npm_{alnum:36-36}",
    "hf_{alnum:34-34}",
    "SG.{url64:22-22}.{url64:43-43}",
    "eyJ{url64:17-33}.eyJ{url64:20-60}.{url64:43-43}",
    "{base64:40-40}",
    "{base64:43-43}=",
    "{alnum:24-48}",
)
# Values that are secrets only when the surrounding context indicates it.
_AMBIGUOUS_TEMPLATES = (
    "{hex:12-22}",
    "{hex:32-40}",
    "{HEX:16-40}",
    "{hex:8-8}-{hex:4-4}-4{hex:3-3}-{hex:4-4}-{hex:12-12}",
    "{Word}{Word}{digits:2-4}",
    "{word}{word}{digits:2-4}",
    "{upper:12-16}",
    "{word}{word}{word}",
    "{word}-{word}-{word}",
    "{letters:8-24}",
    "{LETTERS:8-24}",
)
_PASSWORD_TEMPLATES = ("{mixed:8-20}", "{Word}{digits:2-4}!", "{alnum:8-16}")
# Hard negatives: technical-looking values that are not credentials.
_BENIGN_TEMPLATES = (
    "{word}.{digits:1-4}@{word}{digits:1-2}.{word}.com",
    "{word}{digits:1-3}@{word}.org",
    "{digits:12-19}",
    "{digits:1-3}.{digits:2-3}.{digits:2-3}.{digits:2-3}",
    "+{digits:1-2}-{digits:3-3}-{digits:3-3}-{digits:4-4}",
    "20{digits:2-2}-0{digits:1-1}-1{digits:1-1}T1{digits:1-1}:{digits:2-2}:{digits:2-2}Z",
    "https://{word}.{word}.net/{word}/{digits:2-6}/{word}-{word}",
    "/{word}/{word}{digits:1-2}/{word}_{word}.txt",
    "{word}{Word}{Word}",
    "{Word}{Word}{Word}",
    "{word}.{word}.{Word}{Word}",
    "{word}_{word}_{digits:1-4}",
    "{word}-{digits:1-1}.{digits:1-2}.{digits:1-2}.tar.gz",
    "978-{digits:1-1}-{digits:4-4}-{digits:4-4}-{digits:1-1}",
    "{digits:4-4}-{digits:4-4}-{digits:4-4}-{digits:4-4}",
    "{word}{digits:1-2}.{word}.{word}.org",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "auth_token",
    "api_key",
    "apiKey",
    "access_key",
    "private_key",
    "credential",
    "x-api-key",
    "auth",
)
_BENIGN_NAMES = (
    "id",
    "request_id",
    "uuid",
    "commit",
    "checksum",
    "sha256",
    "md5",
    "etag",
    "version",
    "name",
    "user",
    "file",
    "order",
    "build",
    "trace_id",
    "serial",
    "{word}",
)
_ASSIGNMENT_CONTEXTS = (
    "NAME=VALUE",
    'NAME = "VALUE"',
    "NAME: VALUE",
    '"NAME": "VALUE",',
    "NAME='VALUE'",
    "NAME VALUE",
    "NAME is VALUE",
)
_SECRET_CONTEXTS = (
    "Authorization: Bearer VALUE",
    "Authorization: Basic VALUE",
    "{word}://{word}:VALUE@{word}.net/{word}",
)
_PLAIN_CONTEXTS = ("VALUE", "VALUE", "VALUE.", "VALUE,", "(VALUE)", '"VALUE"')


def _generate_word(rng: Random) -> str:
    onsets = ("", *"bcdfghjklmnpqrstvwz", "th", "ch", "st", "sch", "tr", "ll")
    endings = ("", "", "", *"nrstlx", "ng", "nt", "ck")
    syllables = range(rng.randint(1, 3))
    return "".join(
        rng.choice(onsets) + rng.choice("aeiouaeey") + rng.choice(endings)
        for _ in syllables
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[2]:
            return "".join(
                rng.choices(
                    _ALPHABETS[match[1]], k=rng.randint(int(match[2]), int(match[3]))
                )
            )
        return (
            _generate_word(rng).capitalize()
            if match[1] == "Word"
            else _generate_word(rng)
        )

    return re.sub(r"\{(\w+)(?::(\d+)-(\d+))?\}", expand_placeholder, template)


def _generate_prose(rng: Random) -> str:
    """Generate a few filler words in a random style, or an empty string to simulate a document boundary."""
    suffixes = rng.choice(
        (
            ("", "", "", ",", ".", ".\n"),
            ("", "", "é", "ü", "ñ", "."),
            ("", "!!", " |", "***", "?"),
        )
    )
    prose = " ".join(
        _generate_word(rng) + rng.choice(suffixes)
        for _ in range(rng.choice((0, 4, 4, 4, 4, 4)))
    )
    return rng.choice((prose, prose, prose, prose.title(), prose.upper()))


def _sample_templates(rng: Random) -> tuple[str, str, bool]:
    """Sample a context template and a value template, and return them with their ``is_secret`` label."""

    def sample_assignment(names: tuple[str, ...]) -> str:
        name = _fill_template(rng.choice(("", "", "{word}_")) + rng.choice(names), rng)
        return rng.choice(_ASSIGNMENT_CONTEXTS).replace(
            "NAME", rng.choice((name, name, name.upper(), name.title()))
        )

    secret_context = (
        sample_assignment(_SECRET_NAMES)
        if rng.random() < 0.8
        else rng.choice(_SECRET_CONTEXTS)
    )
    plain_context = rng.choice(_PLAIN_CONTEXTS)
    context, value_templates, is_secret = rng.choice(
        (
            (
                rng.choice((plain_context, plain_context, secret_context)),
                _CREDENTIAL_TEMPLATES,
                True,
            ),
            (secret_context, _AMBIGUOUS_TEMPLATES + _PASSWORD_TEMPLATES, True),
            (
                rng.choice((plain_context, sample_assignment(_BENIGN_NAMES))),
                _AMBIGUOUS_TEMPLATES,
                False,
            ),
            (
                rng.choice(
                    (plain_context, plain_context, sample_assignment(_BENIGN_NAMES))
                ),
                _BENIGN_TEMPLATES,
                False,
            ),
        )
    )
    return context, rng.choice(value_templates), is_secret


def generate_synthetic_snippets(
    count: int, seed: int = 0
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield random ``(text, start, end, is_secret)`` snippets, where ``text[start:end]`` is the generated value."""
    rng = Random(seed)
    for _ in range(count):
        context, value_template, is_secret = _sample_templates(rng)
        prefix, suffix = _fill_template(context, rng).rsplit("VALUE", 1)
        before = f"{_generate_prose(rng)} {prefix}".lstrip()
        value = _fill_template(value_template, rng)
        yield f"{before}{value}{suffix} {_generate_prose(rng)}".rstrip(), len(
            before
        ), len(before) + len(value), is_secret


def generate_synthetic_findings(
    count: int, seed: int = 0
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield ``(before, value, after, is_secret)`` for candidates overlapping the value in each of ``count`` snippets."""
    for text, start, end, is_secret in generate_synthetic_snippets(count, seed):
        for candidate in find_suspicious_strings(text):
            if candidate.start < end and candidate.end > start:
                yield *candidate.excerpt, is_secret

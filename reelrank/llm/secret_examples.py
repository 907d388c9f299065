"""Synthetic findings used to bootstrap the secret scanner before labelled data is available.

Every value is randomly generated in the format of a common credential or a similar-looking
non-secret. None is a real secret.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from reelrank.llm.secret_candidates import find_candidates

_BASE62 = ascii_letters + digits
_HEX = "0123456789abcdef"
# Prefixes of common API key and token formats.
_KEY_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "",
    "",
)
_SECRET_NAMES = (
    "pwd",
    "db_pwd",
    "pass",
    "passphrase",
    "password",
    "auth",
    "credentials",
    "key",
)
_NON_SECRET_NAMES = (
    "name",
    "id",
    "version",
    "path",
    "class",
    "date",
    "file",
    "host",
    "user",
    "type",
)
_WORDS = (
    "account build cache client config content data default event file get handler image index "
    "item list main manager message model module page query read report request response result "
    "server service set source static string table test update user value view window write"
).split()
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "{}: {}",
    "--{}={}",
)


def generate_findings(count: int) -> list[tuple[str, str, str, str, bool]]:
    """Generate ``count`` deterministic ``(kind, before, value, after, is_secret)`` rows."""
    return [finding for _, finding in zip(range(count), _iter_findings(Random(0)))]


def _iter_findings(rng: Random) -> Iterator[tuple[str, str, str, str, bool]]:
    while True:
        is_secret = rng.random() < 0.45
        value, snippet = (
            _generate_secret(rng) if is_secret else _generate_non_secret(rng)
        )
        before = _generate_filler_text(rng, 5)
        after = _generate_filler_text(rng, 3)
        text = before + rng.choice(" \n") + snippet + rng.choice(" \n") + after
        for candidate in find_candidates(text.strip()):
            if candidate.value in value:
                yield candidate.kind, *candidate.in_context, is_secret


def _generate_secret(rng: Random) -> tuple[str, str]:
    """Return a synthetic credential and a text snippet containing it."""
    name = rng.choice((str.lower, str.upper))(rng.choice(_SECRET_NAMES))
    if rng.random() < 0.4:
        password = rng.choice(
            (
                _generate_random_string(rng, _BASE62 + "!#$%*", 8, 15),
                _generate_memorable_password(rng),
            )
        )
        url = f"{_generate_word(rng)}://{_generate_word(rng)}:{password}@{_generate_word(rng)}.example"
        assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(name, password)
        return password, rng.choice((url, assignment, assignment))
    key = rng.choice(
        (
            rng.choice(_KEY_PREFIXES) + _generate_random_string(rng, _BASE62, 20, 48),
            rng.choice(_KEY_PREFIXES)
            + _generate_random_string(rng, _BASE62 + "_-", 20, 48),
            _generate_random_string(rng, _BASE62 + "+/", 24, 88)
            + _generate_random_string(rng, "=", 0, 2),
            "eyJ"
            + ".".join(
                _generate_random_string(rng, _BASE62 + "_-", 20, 44) for _ in range(3)
            ),
            f"xoxb-{_generate_random_string(rng, digits, 10, 13)}-{_generate_random_string(rng, _BASE62, 24, 24)}",
            _generate_random_string(rng, ascii_uppercase + digits, 20, 40),
            _generate_random_string(rng, ascii_lowercase + digits, 24, 40),
        )
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(name, key)
    return key, rng.choice((key, key, assignment, f"Authorization: Bearer {key}"))


def _generate_non_secret(rng: Random) -> tuple[str, str]:
    """Return a non-secret (identifier, path, date or number) and a text snippet containing it."""
    words = [_generate_word(rng) for _ in range(rng.randint(2, 5))]
    number = _generate_random_string(rng, digits, 1, 4)
    if rng.random() < 0.12:
        # The value looks like a password, so only the field name identifies it as a non-secret.
        hard_negative = _generate_memorable_password(rng)
        return hard_negative, rng.choice(_ASSIGNMENT_TEMPLATES).format(
            rng.choice(_NON_SECRET_NAMES), hard_negative
        )
    value = rng.choice(
        (
            words[0] + "".join(map(str.title, words[1:])) + rng.choice(("", number)),
            "".join(map(str.title, words)),
            rng.choice(("", "_", "-", ".")).join(
                rng.sample([*words, number], len(words) + 1)
            ),
            "_".join([*words, number]).upper(),
            "".join(words) + rng.choice("._-") + number,
            f"{'/'.join(words)}{rng.choice('/_-')}{number}.{rng.choice(('html', 'py'))}",
            "-".join(
                _generate_random_string(rng, _HEX, size, size)
                for size in (8, 4, 4, 4, 12)
            ),
            f"{words[0]}-{'.'.join(_generate_random_string(rng, digits, 1, 2) for _ in range(3))}-{words[1]}",
            rng.choice(".-/").join(
                _generate_random_string(rng, digits, 2, 4) for _ in words + words[:1]
            ),
            _generate_random_string(rng, digits, 8, 22),
        )
    )
    assignment = rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice((*_NON_SECRET_NAMES, words[0])), value
    )
    host = f"{words[0]}{_generate_random_string(rng, digits, 0, 2)}.example.{rng.choice(('com', 'org', 'net'))}"
    url_or_email = rng.choice(
        (f"https://{host}/{value}", f"{words[1]}.{number}@{host}")
    )
    snippet = rng.choice((value, value, assignment, assignment, url_or_email))
    return snippet, snippet


def _generate_memorable_password(rng: Random) -> str:
    return (
        _generate_word(rng).title()
        + _generate_random_string(rng, digits, 2, 4)
        + rng.choice(("", "", "!", "#"))
    )


def _generate_filler_text(rng: Random, max_words: int) -> str:
    words = (
        _generate_word(rng) + _generate_random_string(rng, ".,é", 0, 1)
        for _ in range(rng.randint(0, max_words))
    )
    return " ".join(word.title() if rng.random() < 0.2 else word for word in words)


def _generate_word(rng: Random) -> str:
    syllable_range = range(rng.randint(1, 4))
    syllables = (
        _generate_random_string(rng, "bcdfghklmnprstvwz", 1, 2) + rng.choice("aeiou")
        for _ in syllable_range
    )
    return rng.choice(_WORDS) if rng.random() < 0.5 else "".join(syllables)


def _generate_random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

"""Synthetic labelled findings for training the secret classifier until manually reviewed findings are available.

Every value is randomly generated to resemble a common credential format or a harmless look-alike. None is real.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.secret_candidates import find_candidates
from millrace.llm.word_lists import STOP_WORDS
from millrace.operators.frames import create_local_df

FINDING_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
# API token prefixes used by popular services.
_PREFIXES = ("AIza", "ghp_", "glpat-", "hf_", "npm_", "sk-", "sk_live_", "xoxb-")
_SECRET_NAMES = "access_key api_key auth client_secret credentials db_pass passphrase password pwd secret token".split()
_NON_SECRET_NAMES = "author cache_key key keyword passenger primary_key sort_key token_type tokenizer".split()
_DIGEST_NAMES = (
    "checksum commit digest etag integrity md5 request_id revision sha256".split()
)
_PLACEHOLDERS = "${%s} $%s <%s> {{%s}} YOUR_%s_HERE os.environ[%s] config.%s get_%s() example_%s".split()
_NOUNS = """
    abstract account adapter archive buffer builder client config connection controller default document element event
    factory handler image index international library listener manager message network provider reader request resource
    response service session source storage stream string support system template update version widget window
""".split()
_ONSETS = [
    "",
    *"b bl c ch d f g h j k l ll m n p pf qu r rr s sch sh st t th tr v w wh y z".split(),
]
_VOWELS = "a ai au e e ea eau ei eu i ie io o oi ou u".split()
_CODAS = ["", "", *"ch d l n nd ng nt r s st t tz x".split()]
_FUNCTION_WORDS = sorted(STOP_WORDS)


def generate_synthetic_findings(
    spark: SparkSession, n_snippets: int = 8000, seed: int = 0
) -> DataFrame:
    """Return the labelled candidates found in :func:`generate_snippets` as a DataFrame with ``FINDING_SCHEMA``."""
    rows = [
        (
            candidate.kind,
            *candidate.in_context(text),
            is_secret and candidate.start < stop and start < candidate.stop,
        )
        for text, start, stop, is_secret in generate_snippets(n_snippets, seed)
        for candidate in find_candidates(text)
    ]
    return create_local_df(spark, rows, FINDING_SCHEMA)


def generate_snippets(count: int, seed: int) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(text, start, stop, is_secret)`` for short texts that each embed one value at ``start:stop``."""
    rng = random.Random(seed)
    for _ in range(count):
        is_secret = rng.random() < 0.4
        template, value = _random_secret(rng) if is_secret else _random_non_secret(rng)
        prefix, suffix = template.split("%s", 1)
        before = (
            _random_filler_text(rng) + rng.choice(" \n") + prefix
            if rng.random() < 0.9
            else prefix
        )
        after = (
            suffix + rng.choice([" ", " ", "\n", ". ", ", "]) + _random_filler_text(rng)
            if rng.random() < 0.9
            else suffix
        )
        yield before + value + after, len(before), len(before) + len(value), is_secret


def _random_secret(rng: random.Random) -> tuple[str, str]:
    """Return a template with a ``%s`` placeholder and a random secret to fill it."""
    match rng.randrange(10):
        case 0 | 1 | 2 | 3:
            return rng.choice(
                ["%s", "%s", '"%s"', "Bearer %s", "Authorization: Basic %s"]
            ), _random_token(rng)
        case 4 | 5:
            hex_value = _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 24, 64)
            return _random_assignment_template(rng, _SECRET_NAMES), rng.choice(
                [_random_token(rng), hex_value]
            )
        case 6 | 7:
            return _random_assignment_template(rng, _SECRET_NAMES), _random_password(
                rng
            )
        case 8:
            return _random_url_template(rng), _random_password(rng)
    lines = (
        _random_string(rng, _ALPHANUMERIC + "+/", 64, 64)
        for _ in range(rng.randint(1, 2))
    )
    return _random_pem_template(rng), "\n".join(lines)


def _random_non_secret(rng: random.Random) -> tuple[str, str]:
    punctuated_template = "%s" + rng.choice("!#$%&*?") * rng.randint(1, 3)
    inline_template = rng.choice(
        [
            "%s",
            "%s",
            "%s",
            '"%s"',
            "(%s)",
            punctuated_template,
            f"{_random_word(rng, 1)}é%s",
            f"%sä{_random_word(rng, 1)}",
        ]
    )
    match rng.randrange(12):
        case 0 | 1 | 2:
            compound = "".join(
                rng.choices(rng.choice([_NOUNS, _ONSETS + _VOWELS + _CODAS]), k=30)
            )
            word = rng.choice([_random_word(rng, 10), compound])[: rng.randint(20, 32)]
            return inline_template, rng.choice(
                [str.lower, str.lower, str.title, str.upper]
            )(word)
        case 3 | 4:
            return inline_template, _random_identifier(rng, rng.randint(3, 6))
        case 5:
            parts = [
                *rng.sample(_NOUNS, 3),
                str(rng.randrange(3000)),
                _random_identifier(rng, 2),
            ]
            return rng.choice(
                ["%s", "/%s.html", "https://www.example.org/%s"]
            ), "/".join(rng.sample(parts, 4))
        case 6:
            repeated_chars = rng.choice("-_x0A+") * rng.randint(20, 60)
            number = _random_string(rng, string.digits + "-", 20, 30)
            return inline_template, rng.choice(
                [str(uuid.UUID(int=rng.getrandbits(128))), repeated_chars, number]
            )
        case 7:
            return _random_assignment_template(rng, _DIGEST_NAMES), _random_string(
                rng, rng.choice([_HEX, _HEX.upper()]), 32, 64
            )
        case 8:
            return _random_assignment_template(rng, _NON_SECRET_NAMES), rng.choice(
                [_random_identifier(rng, 2), _random_word(rng, 3).title()]
            )
    name = rng.choice([str.lower, str.upper])(rng.choice(_SECRET_NAMES))
    masked = rng.choice("*x") * rng.randint(6, 20)
    dummy_value = rng.choice(
        ["changeme", "password", "REDACTED", "required", "undefined", masked, masked]
    )
    template = rng.choice(
        [
            *[_random_assignment_template(rng, _SECRET_NAMES)] * 3,
            _random_url_template(rng),
            _random_pem_template(rng),
        ]
    )
    return template, rng.choice([rng.choice(_PLACEHOLDERS) % name, dummy_value])


def _random_token(rng: random.Random) -> str:
    url_safe = _ALPHANUMERIC + "-_"
    match rng.randrange(8):
        case 0 | 1:
            return rng.choice(_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48)
        case 2:
            return ".".join(
                prefix + _random_string(rng, url_safe, 20, 40)
                for prefix in ("eyJ", "eyJ", "")
            )
        case 3:
            return _random_string(
                rng, _ALPHANUMERIC + "+/", 24, 64
            ) + "=" * rng.randrange(3)
        case 4:
            letters = rng.choice([string.ascii_lowercase, string.ascii_uppercase])
            return _random_string(rng, letters + string.digits, 24, 48)
    return _random_string(rng, rng.choice([_ALPHANUMERIC, url_safe]), 20, 56)


def _random_password(rng: random.Random) -> str:
    if rng.random() < 0.5:
        return _random_string(rng, _ALPHANUMERIC + "!#%&*?^", 8, 20)
    stem = rng.choice([str.lower, str.title])(
        rng.choice([rng.choice(_NOUNS), _random_word(rng, 2)])
    )
    stem = stem.translate(str.maketrans("aeio", "4310")) if rng.random() < 0.4 else stem
    return (
        stem
        + str(rng.randrange(10 ** rng.randint(1, 4)))
        + rng.choice(["", "!", "#", "$", "?"])
    )


def _random_assignment_template(rng: random.Random, names: list[str]) -> str:
    name = rng.choice([str.lower, str.upper, str.title])(rng.choice(names))
    quote = rng.choice(["", '"', "'"])
    return (
        rng.choice(
            [f"{name} = ", f"{name}=", f"{name}: ", f'"{name}": ', f"export {name}="]
        )
        + f"{quote}%s{quote}"
    )


def _random_url_template(rng: random.Random) -> str:
    scheme = rng.choice(["amqp", "https", "mongodb", "mysql", "postgres", "redis"])
    return f"{scheme}://{rng.choice(_NOUNS)}:%s@{_random_word(rng, 2)}.example.org/{rng.choice(_NOUNS)}"


def _random_pem_template(rng: random.Random) -> str:
    label = rng.choice(["", "EC ", "OPENSSH ", "RSA "]) + "PRIVATE KEY"
    return f"-----BEGIN {label}-----\n%s\n-----END {label}-----"


def _random_identifier(rng: random.Random, n_words: int) -> str:
    words = [
        rng.choice([rng.choice(_NOUNS), _random_word(rng, 2)]) for _ in range(n_words)
    ]
    separator, convert_case = rng.choice(
        [("", str.title), ("_", str.lower), ("_", str.upper), ("-", str.lower)]
    )
    return separator.join(
        map(convert_case, words + [str(rng.randrange(2030))] * (rng.random() < 0.2))
    )


def _random_filler_text(rng: random.Random) -> str:
    words = [
        rng.choice(
            [rng.choice(_FUNCTION_WORDS), rng.choice(_NOUNS), _random_word(rng, 2)]
        )
        for _ in range(4)
    ]
    words = [word.replace("e", "é") for word in words] if rng.random() < 0.2 else words
    convert_case = rng.choice([str.lower, str.lower, str.capitalize, str.upper])
    punctuation = rng.choice(string.punctuation) * rng.randint(1, 3)
    return convert_case(rng.choice([" "] * 6 + [", ", f"{punctuation} "]).join(words))


def _random_word(rng: random.Random, n_syllables: int) -> str:
    return "".join(
        rng.choice(_ONSETS) + rng.choice(_VOWELS) + rng.choice(_CODAS)
        for _ in range(n_syllables)
    )


def _random_string(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

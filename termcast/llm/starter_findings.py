"""Synthetic labelled findings for training the secret scanner until a team has triaged its own.

Every value is randomly generated, so none is a working credential.
"""

import random
import string
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from termcast.llm.secret_candidates import CONTEXT_CHARACTERS, KEY_PREFIXES
from termcast.runtime import create_small_dataframe

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

# Words that are common in identifiers and placeholders but may be missing from a prose corpus.
CODE_WORDS = frozenset(
    "access account api application auth cache client config connection data database default error factory file "
    "handler header here index insert key local manager name page password path provider request response secret "
    "server service session setting static storage string token type update user value version".split()
)

_SECRET_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "access_key",
    "auth_token",
    "password",
    "pwd",
)
_IDENTIFIER_NAMES = (
    "commit",
    "sha256",
    "checksum",
    "md5",
    "digest",
    "etag",
    "request_id",
    "uuid",
    "id",
    "integrity",
)
_ASSIGNMENTS = ('{} = "', "{} = '", "{}=", "{}: ", '"{}": "')
_PATHS = (
    *(
        "",
        "",
        "web",
        "news",
        "src/client.py",
        "app/main.js",
        ".env",
        "config/settings.yaml",
        "deploy/key.pem",
    ),
    *("tests/test_api.py", "docs/guide.md", "README.md", "package-lock.json", "go.sum"),
)
_ALPHANUMERIC = string.ascii_letters + string.digits


def generate_starter_findings(
    spark: SparkSession, words: Iterable[str], n_findings: int = 6000, seed: int = 42
) -> DataFrame:
    """Generate secrets and common false positives in FINDING_SCHEMA, using `words` for values and context."""
    generator = _FindingGenerator(sorted(CODE_WORDS.union(words)), seed)
    return create_small_dataframe(
        spark,
        [generator.finding(index % 5 < 2) for index in range(n_findings)],
        FINDING_SCHEMA,
    )


class _FindingGenerator:
    """Generates random findings. Each finding type is a method that returns (leading text, value, trailing text)."""

    def __init__(self, words: list[str], seed: int):
        self._words = words
        self._random = random.Random(seed)

    def finding(self, is_secret: bool) -> dict:
        secret_types = [self._assigned_key] * 3 + [self._prefixed_key] * 2
        secret_types += [
            self._password,
            self._url_password,
            self._header,
            self._private_key,
        ]
        non_secret_types = [
            self._identifier,
            self._bare_string,
            *[self._compound] * 2,
            self._placeholder,
            self._link,
        ]
        leading, value, trailing = self._pick(
            *(secret_types if is_secret else non_secret_types)
        )()
        before = (self._pick("", *[self._prose() + " "] * 4) + leading)[
            -CONTEXT_CHARACTERS:
        ]
        after = f"{trailing} {self._prose()}"[:CONTEXT_CHARACTERS]
        return {
            "value": value,
            "before": before,
            "after": after,
            "path": self._path(is_secret),
            "is_secret": is_secret,
        }

    def _assigned_key(self) -> tuple[str, str, str]:
        return self._assigned(_SECRET_NAMES, self._opaque())

    def _prefixed_key(self) -> tuple[str, str, str]:
        prefix = self._pick(*KEY_PREFIXES)
        if prefix.isupper():
            key = prefix + self._run(string.ascii_uppercase + string.digits, 16, 16)
        else:
            key = prefix + ".".join(
                self._run(_ALPHANUMERIC, 20, 48)
                for _ in range(3 if prefix == "eyJ" else 1)
            )
        return self._pick(
            ("", key, ""),
            ("", key, ""),
            self._assigned(_SECRET_NAMES + ("key_id",), key),
        )

    def _password(self) -> tuple[str, str, str]:
        return self._assigned(
            ("password", "passwd", "db_password"),
            self._run(_ALPHANUMERIC + "!#%+@", 8, 20),
        )

    def _url_password(self) -> tuple[str, str, str]:
        return (
            f"{self._pick('https', 'postgres')}://{self._word()}:",
            self._run(_ALPHANUMERIC, 8, 24),
            "@host/",
        )

    def _header(self) -> tuple[str, str, str]:
        return (
            self._pick(
                "Authorization: Bearer ", "Authorization: Basic ", "the api key is "
            ),
            self._opaque(),
            "",
        )

    def _private_key(self) -> tuple[str, str, str]:
        lines = [
            self._run(_ALPHANUMERIC + "+/", 64, 64)
            for _ in range(self._random.randint(1, 6))
        ]
        return (
            "-----BEGIN PRIVATE KEY-----\n",
            "\n".join(lines) + self._pick("", "\n-----END PRIVATE KEY-----"),
            "",
        )

    def _identifier(self) -> tuple[str, str, str]:
        inline_mention = (self._pick(*_IDENTIFIER_NAMES) + " ", self._opaque(), "")
        return self._pick(
            inline_mention, self._assigned(_IDENTIFIER_NAMES, self._opaque())
        )

    def _bare_string(self) -> tuple[str, str, str]:
        filler = self._pick("-", "_", "a", "0", "ha") * self._random.randint(20, 70)
        return (
            "",
            self._pick(
                self._opaque(), self._opaque(), self._run(string.digits, 20, 30), filler
            ),
            "",
        )

    def _compound(self) -> tuple[str, str, str]:
        case_fn = self._pick(str.lower, str.lower, str.upper, str.title)
        separator = self._pick("", "", "", "_", "-", "/")
        value = case_fn(self._word())
        min_length = self._random.randint(20, 40)
        while len(value) < min_length:
            value += separator + case_fn(self._word())
        return self._pick(
            ("", value, ""),
            ("", value.capitalize(), "."),
            self._assigned((self._word(),), value),
        )

    def _placeholder(self) -> tuple[str, str, str]:
        name = self._pick(*_SECRET_NAMES)
        placeholders = (
            f"your_{name}_here",
            f"<{name}>",
            f"${{{name.upper()}}}",
            f"${name.upper()}",
            f"{{{{{name}}}}}",
        )
        code_snippets = (
            "os.environ[",
            f"process.env.{name.upper()}",
            f"get_{name}()",
            f"config.{name}",
            self._word() * 2,
        )
        dummy_values = (
            "changeme",
            "[REDACTED]",
            f"example-{name}",
            self._pick("x", "*", "0") * self._random.randint(8, 40),
        )
        value = self._pick(*placeholders, *code_snippets, *dummy_values)
        return self._pick(
            *[self._assigned((name,), value)] * 4, ("https://user:", value, "@host/")
        )

    def _link(self) -> tuple[str, str, str]:
        url_prefix = f"https://{self._word()}.example."
        query_param = (
            f"{url_prefix}com/{self._word()}?{self._pick('v', 'ref', 'page')}=",
            self._opaque(),
            "",
        )
        return self._pick(
            query_param,
            (
                url_prefix,
                f"com/{self._word()}/{self._pick(self._opaque(), self._compound()[1])}",
                "",
            ),
        )

    def _assigned(self, names: tuple[str, ...], value: str) -> tuple[str, str, str]:
        leading = self._pick(*_ASSIGNMENTS).format(
            self._pick(str, str, str.upper)(self._pick(*names))
        )
        return leading, value, leading[-1] if leading[-1] in "\"'" else ""

    def _opaque(self) -> str:
        hex_token = self._random.randbytes(self._pick(16, 20, 32)).hex()
        base64_token = self._run(
            _ALPHANUMERIC + self._pick("", "+/", "-_"), 20, 64
        ) + self._pick("", "", "=")
        uuid_token = str(uuid.UUID(bytes=self._random.randbytes(16)))
        return self._pick(
            hex_token,
            hex_token,
            hex_token.upper(),
            base64_token,
            base64_token,
            uuid_token,
        )

    def _path(self, is_secret: bool) -> str:
        """Sample a path. Secrets can occur anywhere, but are less likely in tests, documentation and lock files."""
        return self._pick(*_PATHS, *(_PATHS[:9] if is_secret else ()))

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _prose(self) -> str:
        return " ".join(self._random.choices(self._words, k=8))

    def _word(self) -> str:
        return self._random.choice(self._words)

    def _pick(self, *choices):
        return self._random.choice(choices)

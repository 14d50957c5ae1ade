"""Synthetic labelled findings to bootstrap the secret model, since real credentials can't be shipped as training data.

Every value is randomly generated to mimic either a common credential format or a typical scanner false positive.
None is a real secret.
"""

import uuid
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from signalframe.llm.secret_network import Finding

_HEX = digits + "abcdef"
_BASE62 = ascii_letters + digits

# Access token prefixes that providers publish for secret scanning.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk-",
    "sk_live_",
    "AIza",
    "hf_",
    "npm_",
    "pypi-",
)

_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey access_key private_key auth credential"
).split()
_NON_SECRET_NAMES = "id name version path url host date file user title size model type email address phone".split()
_DIGEST_NAMES = "sha1 sha256 md5 checksum commit etag digest integrity".split()
_ASSIGNMENT_FORMATS = (
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (' = "', '"'),
    ('="', '"'),
    ("='", "'"),
    ('": "', '",'),
)


def generate_synthetic_findings(
    n_pairs: int = 3000, seed: int = 0
) -> list[tuple[Finding, bool]]:
    """Generate a balanced list of ``(finding, is_secret)`` examples, with ``n_pairs`` in each class."""
    generator = _ExampleGenerator(seed)
    return [
        example
        for _ in range(n_pairs)
        for example in ((generator.secret(), True), (generator.harmless(), False))
    ]


class _ExampleGenerator(Random):
    def secret(self) -> Finding:
        match self.randrange(10):
            case 0 | 1 | 2:
                return self._in_prose(self._key())
            case 3:
                return self._in_prose(
                    self._key(),
                    self.choice(["Bearer ", "Authorization: Bearer ", "Basic "]),
                )
            case 4:
                url_prefix = f"{self.choice(['https', 'postgres', 'mysql', 'redis', 'ftp'])}://{self._word()}:"
                return self._in_prose(self._password(), url_prefix, f"@{self._host()}")
            case 5 | 6 | 7:
                return self._assigned(_SECRET_NAMES, self._password())
        return self._assigned(
            _SECRET_NAMES,
            self.choice([self._key(), self._string(_HEX, 16, 64), self._uuid()]),
        )

    def harmless(self) -> Finding:
        match self.randrange(10):
            case 0:
                return self._assigned(
                    _DIGEST_NAMES,
                    self._string(self.choice([_HEX, _HEX.upper()]), 7, 64),
                )
            case 1:
                return self._in_prose(self._host(), f"{self._numbered('.')}@")
            case 2:
                return self._in_prose(
                    self._numbered(self.choice("._")), "", f"@{self._host()}"
                )
            case 3:
                return self._in_prose(
                    f"//{self._host()}/{self._numbered('/')}",
                    self.choice(["http:", "https:"]),
                )
            case 4 | 5 | 6:
                return self._assigned(_NON_SECRET_NAMES, self._plain_value())
        return self._in_prose(self._plain_value())

    def _key(self) -> str:
        return self.choice(
            [
                self.choice(_TOKEN_PREFIXES) + self._string(_BASE62, 20, 50),
                self.choice(_TOKEN_PREFIXES)
                + f"{self._string(digits, 10, 13)}-{self._string(_BASE62, 20, 32)}",
                self.choice(["AKIA", "ASIA", ""])
                + self._string(ascii_uppercase + digits, 16, 24),
                self._string(self.choice([_BASE62, ascii_lowercase + digits]), 20, 64),
                self._string(_BASE62 + "+/", 24, 88) + self.choice(["", "=", "=="]),
                "eyJ"
                + ".".join(self._string(_BASE62 + "-_", 16, 44) for _ in range(3)),
            ]
        )

    def _password(self) -> str:
        word_with_digits = self.choice([str.capitalize, str.lower])(
            self._word()
        ) + self._string(digits, 1, 4)
        return self.choice(
            [
                word_with_digits + self.choice(["", "!", "#"]),
                self._string(_BASE62 + "!#$%&*", 8, 20),
            ]
        )

    def _plain_value(self) -> str:
        randrange = self.randrange
        return self.choice(
            [
                self._uuid(),
                self._host(),
                self._string(digits, 6, 20),
                self._numbered(self.choice("/_-.")),
                self._numbered(self.choice("_-.")).upper(),
                self._numbered("/") + self.choice([".html", ".py", ".tar.gz", ".png"]),
                self._numbered(" ").title().replace(" ", ""),
                self._word()
                + "".join(self._word().title() for _ in range(randrange(2, 5))),
                self.choice("-.").join(
                    self._string(digits, 1, 4) for _ in range(randrange(3, 6))
                ),
                f"{self._word()}-{randrange(20)}.{randrange(30)}.{randrange(9)}",
                f"{randrange(1990, 2040)}-{randrange(1, 13):02}-{randrange(1, 29):02}T{randrange(24):02}:{randrange(60):02}",
            ]
        )

    def _assigned(self, names: list[str], value: str) -> Finding:
        name = self.choice(["", "", f"{self._word()}_"]) + self.choice(names)
        prefix, suffix = self.choice(_ASSIGNMENT_FORMATS)
        return self._in_prose(
            value,
            self.choice([str.lower, str.lower, str.upper, str.title])(name) + prefix,
            suffix,
        )

    def _in_prose(self, value: str, prefix: str = "", suffix: str = "") -> Finding:
        sep = self.choice(
            [" "] * 6
            + [
                "\n",
                ". ",
                ", ",
                " | ",
                self.choice("!#$%&*") * self.randint(1, 3) + " ",
            ]
        )
        case_fn = self.choice([str.lower, str.lower, str.capitalize, str.upper])
        before, after = (
            case_fn(
                sep.join(self._word("aeiouaeioué") for _ in range(self.randrange(8)))
            )
            for _ in range(2)
        )
        return Finding(before + sep + prefix, value, suffix + sep + after)

    def _host(self) -> str:
        labels = (
            self._word() + self._string(digits, 0, 2),
            self._word(),
            self.choice(["com", "org", "net", "io"]),
        )
        return self.choice([str.lower] * 4 + [str.upper])(".".join(labels))

    def _numbered(self, separator: str) -> str:
        return separator.join(
            [
                *(self._word() for _ in range(self.randint(1, 4))),
                self._string(digits, 1, 4),
            ]
        )

    def _uuid(self) -> str:
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def _word(self, vowels: str = "aeiou") -> str:
        onsets = [*"bcdfghklmnprstvw", "", "", "ch", "st", "th", "pl", "sch"]
        codas = ["", "", *"nrsltx", "ng", "mp"]
        return "".join(
            self.choice(options)
            for options in [onsets, vowels, codas] * self.randint(1, 4)
        )

    def _string(self, characters: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(characters, k=self.randint(min_length, max_length)))

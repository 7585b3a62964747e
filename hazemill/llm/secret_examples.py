"""Synthetic training data for the secret tagger: credentials in common formats and hard negatives.

Real secrets are too rare to train on and must not be collected, so the tagger's corpus sample is
augmented with these examples. All values are randomly generated; none is a working credential.
"""

import re
import string
from random import Random

# In a template, the placeholder <n-m:name> expands to n to m characters from the named alphabet.
ALPHABETS = {
    "digit": string.digits,
    "hex": string.hexdigits[:16],
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
}
PLACEHOLDER_PATTERN = re.compile(r"<(\d+)-(\d+):(\w+)>")

# Key formats that count as secrets in any context.
KEY_TEMPLATES = (
    "<24-64:hex>",
    "<24-48:base62>",
    "<1-1:base62><30-42:base64><1-1:base62>",
    "<4-4:upper><16-16:base32>",
    "<2-4:lower>_<30-40:base62>",
    "sk-<32-48:base62>",
    "sk_live_<24-32:base62>",
    "xoxb-<10-13:digit>-<24-24:base62>",
    "eyJ<16-32:base62>.eyJ<20-60:base62>.<43-43:base62>",
)

# Values that count as secrets only after a keyword such as those in SECRET_KEYWORDS.
PASSWORD_TEMPLATES = (
    "<8-20:hex>",
    "<8-20:base62>",
    "<4-9:lower><1-4:digit>",
    "<1-1:upper><3-8:lower><2-4:digit>",
    "<3-6:lower>-<3-6:lower>-<2-4:digit>",
)
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "credential",
    "DB_PASSWORD",
)
NON_SECRET_NAMES = (
    "user",
    "name",
    "host",
    "version",
    "id",
    "color",
    "file",
    "region",
    "max_size",
)
ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    '{name} = "{value}"',
    "{name} = {value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "{name}='{value}';",
    "--{name} {value}",
    "the {name} is {value}",
    "my {name} is {value}.",
)
KEY_CONTEXT_TEMPLATES = (
    "{value}",
    "{value}.",
    '"{value}"',
    "({value}),",
    "Authorization: Bearer {value}",
)

# Values that look like secrets but are not.
HARD_NEGATIVE_TEMPLATES = (
    "<8-8:hex>-<4-4:hex>-<4-4:hex>-<4-4:hex>-<12-12:hex>",
    "<3-8:lower>.<1-3:digit>@<3-6:lower><0-1:digit>.example.com",
    "<1-3:digit>.<1-3:digit>.<1-3:digit>.<1-3:digit>",
    "+<1-2:digit> (<3-3:digit>) <3-3:digit>-<4-4:digit>",
    "<1-19:digit>",
    "<4-4:digit>-<2-2:digit>-<2-2:digit>T<2-2:digit>:<2-2:digit>",
    "https://example.org/<3-12:lower>/<4-4:digit>/<3-9:lower>-<3-9:lower>.html",
    "<3-8:lower><1-1:upper><3-9:lower><1-1:upper><3-9:lower><0-1:digit>",
    "<3-9:upper>_<3-9:upper>_<0-9:upper><0-2:digit>",
    "<14-30:upper>",
    "<16-40:lower>",
    "#<6-7:hex>",
    "<1-5:lower><1-3:digit>",
)
PROSE_AFTER_KEYWORD = (
    "was changed",
    "is missing",
    "must be set.",
    "= None",
    "and name",
    "is unknown",
)


def generate_example_phrase(rng: Random) -> tuple[str, str, str]:
    """Return a random (prefix, secret, suffix) example. The secret is empty for negative examples."""

    def sample_value(templates: tuple[str, ...]) -> str:
        def expand_placeholder(match: re.Match) -> str:
            length = rng.randint(int(match[1]), int(match[2]))
            return "".join(rng.choices(ALPHABETS[match[3]], k=length))

        return PLACEHOLDER_PATTERN.sub(expand_placeholder, rng.choice(templates))

    def add_context(
        value: str, contexts: tuple[str, ...], names: tuple[str, ...]
    ) -> tuple[str, ...]:
        prefix, suffix = rng.choice(contexts).split("{value}")
        return prefix.replace("{name}", rng.choice(names)), value, suffix

    match rng.randrange(8):
        case 0 | 1:
            return add_context(
                sample_value(KEY_TEMPLATES), KEY_CONTEXT_TEMPLATES, SECRET_KEYWORDS
            )
        case 2:
            return add_context(
                sample_value(KEY_TEMPLATES),
                ASSIGNMENT_TEMPLATES,
                SECRET_KEYWORDS + NON_SECRET_NAMES,
            )
        case 3 | 4:
            return add_context(
                sample_value(PASSWORD_TEMPLATES), ASSIGNMENT_TEMPLATES, SECRET_KEYWORDS
            )
        case 5:
            return (
                "".join(
                    add_context(
                        sample_value(PASSWORD_TEMPLATES + HARD_NEGATIVE_TEMPLATES),
                        ASSIGNMENT_TEMPLATES,
                        NON_SECRET_NAMES,
                    )
                ),
                "",
                "",
            )
        case 6:
            return (
                f"{sample_value(HARD_NEGATIVE_TEMPLATES)} {rng.choice(SECRET_KEYWORDS)} {sample_value(PROSE_AFTER_KEYWORD)}",
                "",
                "",
            )
    return sample_value(HARD_NEGATIVE_TEMPLATES), "", ""

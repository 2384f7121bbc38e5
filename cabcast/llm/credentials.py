"""Generate synthetic credentials in common formats and contexts, plus hard negatives, to train a tagger.

Corpora have no labelled secrets, and real ones should not be retained for training. Every value is
randomly generated on demand and is not a working credential.
"""

import random
import re
import string
import uuid

# A labelled text segment: (text, is_secret).
Part = tuple[str, bool]

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABETS = {
    "a": _ALPHANUMERIC,
    "b": _ALPHANUMERIC + "+/",
    "d": string.digits,
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "n": string.ascii_lowercase + string.digits,
    "p": _ALPHANUMERIC + "!#$%&*",
    "U": string.ascii_uppercase + string.digits,
    "u": _ALPHANUMERIC + "-_",
}
# In a format, <a8-12> expands to 8 to 12 characters from alphabet "a", and <w> to a word.
_FIELD = re.compile(r"<(\w)(?:(\d+)(?:-(\d+))?)?>")
# Keys are secrets in any context; passwords only when the surrounding text identifies them.
_KEY_FORMATS = (
    "<a28-64>",
    "<b40>",
    "<b42-86>==",
    "<l2-4>_<a24-40>",
    "<l2-5>-<u20-48>",
    "<l2>_<w>_<a24-32>",
    "<l4>-<d11-13>-<d11-13>-<a24>",
    "<n28-40>",
    "<U26-40>",
    "eyJ<u17-33>.eyJ<u30-90>.<u43>",
)
_PASSWORD_FORMATS = (
    "<a8-20>",
    "<n8-16>",
    "<p8-16>",
    "<w><d2-4>",
    "<W><w><d1-4>",
    "<W><d2-4><W>",
)
_NON_SECRET_FORMATS = (
    "<W><W><W><W>",
    "<d1-3>.<d1-3>.<d1-3>.<d1-3>",
    "<d3>-<d3>-<d4>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "<d8-16>",
    "<h7-12>",
    "<l3>.<d2>@<w><d1>.example.com",
    "<U1-3>-<W>",
    "<U2-4>-<d3-6>",
    "<W>-<W>",
    "<w>-<w>",
    "<w>",
    "<w><d2-4>",
    "<w><W><W><d1-2>",
    "<w>_<w>_<w>_<d4>.<l3>",
    "https://<w>.example.org/<w>/<d4>/<w>-<w>",
    "v<d1>.<d1-2>.<d1-2>-rc<d1>",
)
_SECRET_NAMES = "password pwd pass passphrase secret token credentials access_key private_key auth".split()
_NON_SECRET_NAMES = (
    "user name host id version path commit date contact build request_id".split()
)
_WORDS = "amber batch cloud delta ember field grove harbor index juniper kernel lemon meadow night orbit".split()
_CONTEXT_TEMPLATES = (
    "{name}={}",
    "{NAME}={}",
    "{name}: {}",
    '{name} = "{}"',
    "{name}='{}'",
    '"{name}": "{}",',
    "--{name} {}",
    "<{name}>{}</{name}>",
    "the {name} is {}",
    "with {name} {}",
)
_SECRET_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "db://admin:{}@db.example.org/main",
)


def generate_synthetic_snippet(rng: random.Random) -> list[Part]:
    """Generate a key, password or non-secret value, either standalone or embedded in code, configuration or prose."""
    formats = rng.choice(
        [_KEY_FORMATS, _PASSWORD_FORMATS, _NON_SECRET_FORMATS, _NON_SECRET_FORMATS]
    )
    value = _fill_template(rng.choice(formats), rng)
    is_secret = formats is not _NON_SECRET_FORMATS
    name = rng.choice(_SECRET_NAMES if is_secret else _NON_SECRET_NAMES)
    contexts = (
        _CONTEXT_TEMPLATES
        + _SECRET_CONTEXT_TEMPLATES * is_secret
        + ("{}", "{}.", "({})") * 2 * (formats is not _PASSWORD_FORMATS)
    )
    if not is_secret and rng.random() < 0.1:
        value = str(uuid.UUID(int=rng.getrandbits(128)))
    elif not is_secret and rng.random() < 0.15:
        value, name = rng.choice(_WORDS), rng.choice(_SECRET_NAMES)
    prefix, suffix = (
        part.format(name=name, NAME=name.upper())
        for part in rng.choice(contexts).split("{}")
    )
    return [(prefix, False), (value, is_secret), (suffix, False)]


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        kind, min_len, max_len = match.groups()
        if not min_len:
            return rng.choice(_WORDS).title() if kind.isupper() else rng.choice(_WORDS)
        return "".join(
            rng.choices(
                _ALPHABETS[kind], k=rng.randint(int(min_len), int(max_len or min_len))
            )
        )

    return _FIELD.sub(expand_placeholder, template)

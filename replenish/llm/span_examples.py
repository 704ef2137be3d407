"""Synthetic annotated sentences for training the PII model when no labelled data is available.

All values are randomly generated from format templates, not taken from real people. Each sentence
contains one or two values, either PII or hard negatives, optionally preceded by a context keyword.
"""

import random
import re
from collections.abc import Iterator
from string import ascii_lowercase

from replenish.llm.span_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    luhn_sum,
)

# Placeholders: # is a digit, % a digit from 2 to 9, ~ a hex digit, * a word and ^ a byte value;
# <D>, <M> and <Y> are a day, month and year.
_UNAMBIGUOUS_FORMATS = {
    "email": "*@*.com|*.*@*.*.org|*é@*.fr|*##@*.de|* @ *.com|* [at] * [dot] com|*(at)*.net"
    "|*.* at * dot org|*[at]*[dot]*[dot]uk",
    "ip": "^.^.^.^|^[.]^[.]^[.]^|2~~~:~~~:~~~~:~~:~~~~:~~~:~~~~:~~~~|2~~~:~~~::~~:~~~~|fe80::~~~~",
    "card": "4###############|5### #### #### ####|4###-####-####-####|5###.####.####.####"
    "|37## ###### #####|6011############",
    "phone": "(%##) %##-####|%##-%##-####|%##.%##.####|+1 (%##) %##-####|+%# ### ### ###"
    "|0% ## ## ## ##|0%.##.##.##.##|0%# #### ####|0%##/#######|+%# ## ########|1-%##-%##-####",
    "iban": "DE00 #### #### #### #### ##|ES00####################|GB00 WEST #### #### #### ##",
    "national_id": "1##-%#-%###|4##-%#-%###|6##-%#-%###",
}
# Formats that count as PII only when the context indicates it.
_AMBIGUOUS_FORMATS = {
    "phone": "%#########|%## %## ####|%##-####|0%#########",
    "national_id": "1##%#%###|5## %# %###",
    "birth_date": "<D>.<M>.<Y>|<M>/<D>/<Y>|<Y>-<M>-<D>",
}
_NON_PII_FORMATS = (
    "* at *.com|* at *.*|#.#.#.#.#|#.##.#.###.#|%##.9##.^.^|#.##|#.#.##|##:##|##:##:##"
    "|~~:~~:~~:~~:~~:~~|face::add|978##########|978-#-####-####-#|1############|<Y>-<Y>|<Y> <Y> <Y>"
    "|<Y> <Y> <Y> <Y>|# ### ###|## ### ### ###|### ## ### # #### ##|#### #### #### #### #### ####"
    "|##.######|###-###|##/##|###.##|#####-####|AB## ####|XY##########|## ## ## ## ## ## ## ##"
)
_FILLER_WORDS = (
    "the a of and to in is was for on with at it see from now please yesterday information "
    "unfortunately und der vielleicht le la de toujours el y siempre"
).split()


def generate_synthetic_examples(
    n_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield synthetic sentences with their labelled PII spans."""
    rng = random.Random(seed)
    for _ in range(n_examples):
        text = " ".join(rng.choices(_FILLER_WORDS, k=rng.randrange(5)))
        spans = []
        for _ in range(rng.choice([1, 1, 2])):
            kind, value, keywords = _sample_entity(rng)
            prefix = keywords and rng.choice(keywords.split()) + rng.choice(
                [" ", ": ", " is ", " no. "]
            )
            text = f"{text} {prefix.title() if rng.random() < 0.3 else prefix}{value}".lstrip()
            spans += [Span(kind, len(text) - len(value), len(text))] if kind else []
        suffix = " ".join(
            [rng.choice(["", ".", ",", "!"]), *rng.choices(_FILLER_WORDS, k=3)]
        )
        yield text + suffix * (rng.random() < 0.9), spans


def _sample_entity(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a PII kind (None for non-PII), a value, and the keywords that may precede it."""
    sample = rng.random()
    has_keyword = rng.random() < 0.5
    if sample < 0.4:
        kind = rng.choice(list(_UNAMBIGUOUS_FORMATS))
        value = _apply_check_digits(
            kind, _fill_random_format(_UNAMBIGUOUS_FORMATS[kind], rng), rng
        )
        return kind, value, PII_KEYWORDS[kind] if has_keyword else ""
    if sample < 0.7:
        kind = rng.choice(list(_AMBIGUOUS_FORMATS))
        value = _fill_random_format(_AMBIGUOUS_FORMATS[kind], rng)
        if sample < 0.53:
            return kind, value, PII_KEYWORDS[kind]
        return None, value, NON_PII_KEYWORDS if has_keyword else ""
    if sample < 0.78:
        kind = rng.choice(["card", "phone", "national_id"])
        return (
            None,
            _fill_random_format(_UNAMBIGUOUS_FORMATS[kind], rng),
            NON_PII_KEYWORDS,
        )
    return (
        None,
        _fill_random_format(_NON_PII_FORMATS, rng),
        NON_PII_KEYWORDS if has_keyword else "",
    )


def _fill_random_format(formats: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "%": lambda: rng.randrange(2, 10),
        "~": lambda: f"{rng.randrange(16):x}",
        "*": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randrange(2, 9))),
        "^": lambda: rng.randrange(256),
        "<D>": lambda: f"{rng.randrange(1, 29):02}",
        "<M>": lambda: f"{rng.randrange(1, 13):02}",
        "<Y>": lambda: rng.randrange(1930, 2030),
    }
    return re.sub(
        r"[#%~*^]|<.>",
        lambda m: str(generators[m[0]]()),
        rng.choice(formats.split("|")),
    )


def _apply_check_digits(kind: str, value: str, rng: random.Random) -> str:
    """Set valid check digits, skipping some cards to simulate typos, which are still PII."""
    if kind == "card" and rng.random() < 0.85:
        digits = re.sub(r"\D", "", value[:-1])
        return f"{value[:-1]}{-luhn_sum(digits + '0') % 10}"
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value

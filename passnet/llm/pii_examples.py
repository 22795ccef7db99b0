"""Labelled spans of personal data for a corpus that has none.

What the patterns find in a text is labelled. To teach a tagger more than the patterns know, random values in other
customary forms are written into the text, and so are look-alikes that are not personal data.
"""

import random
import re
import string

from passnet.llm.pii_patterns import find_pattern_spans
from passnet.llm.tagger import Span

# In these templates, '#' is a random digit and a letter in braces is a placeholder defined in ``_fill_template``.
_PII_TEMPLATES = {
    "email": (
        "{u}@{h}.{t}",
        "{u}@{h}.{w}.{t}",
        "{u} [at] {h} [dot] {t}",
        "{u}[at]{h}.{t}",
        "{u}(at){h}.{t}",
    ),
    "ip": ("{o}.{o}.{o}.{o}", "{o}[.]{o}[.]{o}[.]{o}"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "{n}",
        "{n} {n}",
        "{n}.{n}",
        "+{o}",
        "({o})",
        "[{o}]",
        "{o}%",
        "${o}.##",
        "{o},###,###",
        "{o}-{o}",
        "{w}{n}",
    ),
    *(
        "####",
        "(####)",
        "####-####",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "####-##-## ##:##",
    ),
    *(
        "#.#",
        "#.#.",
        "v#.#.#",
        "{o}.{o}.{o}",
        "{o} {o} {o} {o} {o}",
        "####, ####, ####",
    ),
    *(
        "{x}",
        '{w} = "{x}"',
        "@{w}",
        "{w}.{t}",
        "https://{h}.{t}/{w}/{n}",
        "{w}_{w}",
        "{w}-{w}",
        "({w})",
        "[{w}]",
    ),
    *("at {w}.{t}", "{w}{p}", "{p}", "{r}", "{r}", "{w}{w}{w}{w}{w}{w}{w}"),
)
_PII_FRACTION = 0.45

# Fraction of values inserted directly before another from the same template, to simulate a list.
_LIST_FRACTION = 0.2

_INSERTIONS = 6
_CHARACTERS_PER_INSERTION = 40


def labelled_text(text: str) -> tuple[str, list[Span]]:
    """Insert synthetic values between words and return the new text and its spans. Hard negatives have kind ``None``."""
    rng, spans = random.Random(text), list(find_pattern_spans(text))
    for insertion in range(
        min(_INSERTIONS, len(text) // _CHARACTERS_PER_INSERTION + 1)
    ):
        if not insertion or rng.random() >= _LIST_FRACTION:
            insert_pos = text.rfind(" ", 0, rng.randint(0, len(text))) + 1
            kind = (
                rng.choice(list(_PII_TEMPLATES))
                if rng.random() < _PII_FRACTION
                else None
            )
            template = rng.choice(
                _PII_TEMPLATES[kind] if kind else _HARD_NEGATIVE_TEMPLATES
            )
        if any(span.start < insert_pos < span.end for span in spans):
            continue
        value = _fill_template(template, rng)
        prefix = rng.choice(["", "", "", "", "\n", *rng.sample('("<:=', 1)])
        closing_punctuation = rng.choice(')">!?;#$%&*') * rng.randint(1, 3)
        suffix = rng.choice([" ", " ", " ", "\n", ". ", ", ", closing_punctuation])
        start, shift = insert_pos + len(prefix), len(prefix + value + suffix)
        spans = [
            (
                span
                if span.start < insert_pos
                else Span(span.kind, span.start + shift, span.end + shift)
            )
            for span in spans
        ]
        text, spans = text[:insert_pos] + prefix + value + suffix + text[insert_pos:], [
            *spans,
            Span(kind, start, start + len(value)),
        ]
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def fill_random_template(*templates: str) -> str:
        return _fill_template(rng.choice(templates), rng)

    placeholder_generators = {
        "#": lambda: random_string(string.digits, 1, 1),
        "{h}": lambda: fill_random_template("{w}", "{w}", "{w}#", "{w}-{w}"),
        "{n}": lambda: random_string(string.digits, 1, 8),
        "{o}": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "{p}": lambda: random_string(string.punctuation, 1, 6),
        "{r}": lambda: random_string(
            rng.choice(string.punctuation + "ax  \n\nééé"), 3, 60
        ),
        "{t}": lambda: fill_random_template(
            "com", "org", "net", "edu", random_string(string.ascii_lowercase, 2, 3)
        ),
        "{u}": lambda: fill_random_template(
            "{w}", "{w}.{w}", "{w}_{w}", "{w}##", "{w}.##"
        ),
        "{w}": lambda: random_string(string.ascii_lowercase + "aeiou" * 2, 2, 9),
        "{x}": lambda: random_string("0123456789abcdef", 16, 48),
    }
    return re.sub(
        r"#|\{\w}", lambda match: placeholder_generators[match[0]](), template
    )

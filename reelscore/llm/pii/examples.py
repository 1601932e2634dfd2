"""Annotated lines for a corpus that has none: made-up personal data and lookalikes, set among its own words."""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from reelscore.llm.pii.rules import Span, passes_luhn

Example = tuple[str, list[Span]]

# Vocabulary for generating names and addresses, plus default filler words in case the corpus is empty.
GIVEN_NAMES = (
    "Ahmed Alice Ana Anna Carlos David Elena Emily Emma Fatima Hans James Jane Jean Jennifer John José Laura Linda "
    "Maria Marie Mary Michael Olga Paul Peter Priya Robert Sarah Sophie Thomas William"
).split()
STREET_WORDS = "Street Road Avenue Lane Drive Boulevard Way Court St Ave Rd".split()
DOMAINS = "com org net edu de fr es io".split()
DEFAULT_WORDS = "The river is wide, and we walked to the old bridge. It was late in the day. This is a view.".split()

# Formats for each PII kind. A '#' is a random digit, and a name in braces is a field of `_ExampleGenerator`.
ENTITY_TEMPLATES = {
    "email": [
        "{user}@{word}.{domain}",
        "{user}@{word}#.{word}.{domain}",
        "{user} [at] {word} [dot] {domain}",
        "{user} (at) {word} (dot) {domain}",
        "{user}(at){word}.{domain}",
        "{user} @ {word}.{domain}",
    ],
    "ip": ["{byte}.{byte}.{byte}.{byte}"],
    "card": ["{card}"],
    "phone": [
        "+# (###) ###-####",
        "+# ### ### ####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ],
    "name": [
        "{name} {name}",
        "{given} {name}",
        "{given} {initial}. {name}",
        "{given} {name}-{name}",
        "{name}",
    ],
    "address": [
        "{number} {name} {street}",
        "{number} {name} {name} {street}",
        "{number} rue {name}",
        "Calle {name} {number}",
    ],
    "national_id": ["###-##-####"],
    "secret": ["{key}"],
}
# Surrounding context for each PII kind, with '_' as the entity placeholder.
CONTEXT_TEMPLATES = {
    "email": ["_", "_", "_", "mail _", "<_>"],
    "ip": ["_", "_", "_", "host _", "(_)"],
    "card": ["_", "_", "_", "card _", "card: _"],
    "phone": ["_", "_", "_", "call _", "Tel. _"],
    "name": [
        *(
            "Mr. _",
            "Mrs. _",
            "Ms. _",
            "Dr. _",
            "Prof. _",
            "Herr _",
            "Frau _",
            "Madame _",
            "Monsieur _",
            "Señor _",
        ),
        *("Señora _", "Dear _", "my name is _", "Name: _", "signed by _", "Regards, _"),
    ],
    "address": ["_", "_", "lives at _", "Address: _"],
    "national_id": ["_", "_", "SSN _", "SSN: _"],
    "secret": [
        'token = "_"',
        'api_key = "_"',
        "secret = '_'",
        "password: _",
        "key=_",
        "token: _",
        "Bearer _",
    ],
}
# Formats that resemble PII but should not be detected.
HARD_NEGATIVE_TEMPLATES = [
    *(
        "{number}",
        "{number}.##",
        "{number},###",
        "{number}%",
        "${number}",
        "20##-0#-1#",
        "1#.0#.19##",
        "1#:2#",
    ),
    *(
        "Version #.#",
        "v#.#.#",
        "#.##.#",
        "{byte}.{byte}.{byte}",
        "{byte}.9##.{byte}.{byte}",
        "3##.{byte}.{byte}.4##",
    ),
    *(
        "{no_card}",
        "{no_card}",
        "{no_card}",
        "order ########",
        "ISBN 978-#-##-######-#",
        "pages ###-###",
        "19##-20##",
    ),
    *(
        "commit {key}",
        "{key}",
        "{word}#",
        "@{word}",
        "{number} {word} {word}",
        "{number} {name}",
        "{name} {number}",
    ),
    *(
        "{name} {name}",
        "{word}. {name} {name}",
        "the {name} {name} {name}",
        "is {name} {name}",
        "by {name}",
    ),
    *(
        "{word}, {name}",
        "{initial} {name}",
        "{name} {initial}. {name}",
        "{name}. {name} {name}",
        "{name}-{name}",
    ),
]


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int
) -> Iterator[Example]:
    """Generate annotated lines from the words in `texts`, each with up to three entities or hard negatives.

    Words containing a digit or an at sign are excluded because they may be unlabelled PII.
    """
    words = [
        word
        for text in texts
        for word in text.split()
        if len(word) < 40 and not re.search(r"[\d@]", word)
    ]
    generator = _ExampleGenerator(words + DEFAULT_WORDS, Random(seed))
    return (generator.line() for _ in range(n_examples))


class _ExampleGenerator:
    def __init__(self, words: list[str], rng: Random):
        self._words, self._random = words, rng
        self._fields = {
            "word": self._word,
            "name": lambda: self._word().capitalize(),
            "given": lambda: rng.choice(GIVEN_NAMES),
            "initial": lambda: rng.choice(string.ascii_uppercase),
            "street": lambda: rng.choice(STREET_WORDS),
            "domain": lambda: rng.choice(DOMAINS),
            "user": lambda: self._fill(
                ["{word}", "{word}.{word}", "{word}##", "{word}.##", "{word}_{word}"]
            ),
            "byte": lambda: str(rng.randrange(rng.choice([10, 256, 256, 256]))),
            "number": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
            "key": self._key,
            "card": lambda: self._card_number(valid=True),
            "no_card": lambda: self._card_number(valid=False),
        }

    def line(self) -> Example:
        text, spans = self._filler(), []
        for _ in range(self._random.randint(0, 3)):
            prefix, entity, suffix, kind = self._insertion()
            text += prefix
            if kind:
                spans.append(Span(len(text), len(text) + len(entity), kind))
            text += (
                entity + suffix + self._random.choice(["", "", "", ".", ",", "!"]) + " "
            )
            # Insert a lowercase word, since a capitalised one would look like part of the name or address.
            text += self._word() + " " if kind in ("name", "address") else ""
            text += self._filler()
        return text, spans

    def _insertion(self) -> tuple[str, str, str, str | None]:
        if self._random.random() < 0.45:
            return "", self._fill(HARD_NEGATIVE_TEMPLATES), "", None
        kind = self._random.choice([*ENTITY_TEMPLATES, "name", "name"])
        entity = self._fill(ENTITY_TEMPLATES[kind])
        context = self._random.choice(CONTEXT_TEMPLATES[kind])
        if entity.split()[0] in GIVEN_NAMES and self._random.random() < 0.6:
            context = "_"
        prefix, _, suffix = context.rpartition("_")
        return prefix, entity, suffix, kind

    def _fill(self, templates: list[str]) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return (
                self._fields[match[1]]()
                if match[1]
                else self._random.choice(string.digits)
            )

        return re.sub(
            r"#|\{(\w+)\}", expand_placeholder, self._random.choice(templates)
        )

    def _filler(self) -> str:
        start = self._random.randrange(len(self._words))
        return "".join(
            f"{word} "
            for word in self._words[start : start + self._random.randint(0, 7)]
        )

    def _word(self) -> str:
        return "".join(
            self._random.choices(string.ascii_lowercase, k=self._random.randint(4, 9))
        )

    def _key(self) -> str:
        letters = self._random.choice(["abcdef", string.ascii_letters])
        return "".join(
            self._random.choices(
                string.digits * 2 + letters, k=self._random.randint(24, 48)
            )
        )

    def _card_number(self, valid: bool) -> str:
        template = self._random.choice(
            ["#" * 16, "#" * 16, "#### #### #### ####", "####-####-####-####", "#" * 15]
        )
        while passes_luhn(re.sub(r"\D", "", number := self._fill([template]))) != valid:
            continue
        return number

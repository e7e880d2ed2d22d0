"""Generate synthetic training examples for the PII model from an unannotated corpus.

Each corpus text is labelled with the regex patterns and injected with synthetic mentions: once with
an identifying cue, and again without one. Non-PII look-alikes are added as hard negatives. The
model thus learns the corpus's ordinary vocabulary, the cues, and how much to trust a repetition.
"""

import random
import re
import string
from collections.abc import Callable, Sequence

from tallyhouse.llm.personal_patterns import Span, passes_luhn, find_pattern_spans
from tallyhouse.llm.personal_words import (
    ABBREVIATIONS,
    SURNAME_PREFIXES,
    SURNAME_SUFFIXES,
    WORD_CLASSES,
)

# Template syntax: _ is the mention, * is a random pseudo-word, and other tokens name word classes.
_TITLE_TEMPLATES = ("title _", "title _", "title title _", "greeting title _")
_PERSON_TEMPLATES = (
    *(
        "role _",
        "possessive role _",
        "role is _",
        "role naming _",
        "naming _",
        "being_called _",
    ),
    *(
        "possessive naming is _",
        "meeting _",
        "calling _",
        "talking to _",
        "greeting to _",
    ),
    *("authoring by _", "saying _", "_ saying", "_ is saying", "_ possessive role"),
    *("_ meeting", "i am _", "greeting _", "small greeting _"),
)
_NAME_TEMPLATES = _TITLE_TEMPLATES + _PERSON_TEMPLATES
_NEUTRAL_TEMPLATES = (
    *("_", "_", "_", "_", "_", "preposition _", "to _", "by _", "is _"),
    *("* am _", "* particle _"),
)
_NON_PERSON_TEMPLATES = (
    *(
        "article _",
        "article _ saying",
        "thing _",
        "thing naming _",
        "thing naming is _",
    ),
    *("thing is calling _", "thing calling _", "article _ thing"),
)
_PHONE_TEMPLATES = (
    *(
        "phone _",
        "phone _",
        "phone number _",
        "possessive phone is _",
        "phone number is _",
    ),
    *("possessive number is _", "calling _", "calling preposition _", "phone to _"),
    *(
        "calling small preposition _",
        "calling * * preposition _",
        "phone * * _",
        "calling * * _",
    ),
)
_REFERENCE_TEMPLATES = (
    "reference _",
    "reference number _",
    "reference number is _",
    "reference * _",
)
# Uninformative context that can surround any template.
_TEMPLATE_PREFIXES = ("", "", "", "", "small ", "small ", "and ", "small small ")
_TEMPLATE_SUFFIXES = (
    *(
        "",
        "",
        "",
        "",
        "",
        "",
        " is",
        " and",
        " small",
        " preposition",
        " article",
        " to",
    ),
    *(" authoring", " calling", " talking"),
)

# Each 9 is a placeholder for a random digit.
_PHONE_FORMATS = (
    *(
        "999-9999",
        "999-999-9999",
        "(999) 999-9999",
        "999.999.9999",
        "099 9999999",
        "09999999999",
    ),
    *(
        "099 9999 9999",
        "09999 999999",
        "09 99 99 99 99",
        "999 999 999",
        "0999/999999",
        "999 9999",
    ),
    *("1-999-999-9999", "099-999 99 99"),
)
_NUMBER_FORMATS = (
    *(
        "9999",
        "9999",
        "99",
        "999",
        "9.9",
        "9.9.9",
        "9999-99-99",
        "99.99",
        "99:99",
        "9,999,999",
    ),
    *("99/99/9999", "9am", "$999"),
)
_REFERENCE_FORMATS = (
    "9999999",
    "9999-9999",
    "999-9999",
    "9" * 10,
    "9" * 16,
    "999.999.999.999",
)

# A mention is (template, value, PII kind). The kind is None for negative examples.
_Mention = tuple[str, str, str | None]


def _word(draw: random.Random) -> str:
    syllables = range(draw.randint(2, 4))
    return "".join(
        draw.choice("bdfghklmnprstvz") + draw.choice("aeiou") for _ in syllables
    )


def _sample_word(draw: random.Random, *word_classes: str) -> str:
    return draw.choice(WORD_CLASSES[draw.choice(word_classes)])


def _number(draw: random.Random, formats: Sequence[str]) -> str:
    return re.sub("9", lambda _: str(draw.randrange(10)), draw.choice(formats))


def _sample_affixed_name(draw: random.Random, affix_probability: float) -> str:
    stem = _word(draw)
    affixed = draw.choice(SURNAME_PREFIXES) + stem, stem + draw.choice(SURNAME_SUFFIXES)
    return draw.choice(affixed) if draw.random() < affix_probability else stem


def _sample_surname(draw: random.Random) -> str:
    return (
        _sample_word(draw, "surname")
        if draw.random() < 0.2
        else _sample_affixed_name(draw, 0.25)
    )


def _named(
    draw: random.Random, templates: Sequence[str], *names: str
) -> list[_Mention]:
    full_name = " ".join(names)
    name_parts = [name for name in names if not name.endswith(".")]
    repeats = [
        draw.choice([*name_parts, full_name])
        for _ in range(draw.choice([0, 0, 1, 3, 5, 8]))
    ]
    mentions = [
        (draw.choice(templates), full_name),
        *((draw.choice(_NEUTRAL_TEMPLATES), n) for n in repeats),
    ]
    return [(template, name.title(), "name") for template, name in mentions]


def _generate_context_cued_name(draw: random.Random) -> list[_Mention]:
    """Generate a name that can be identified only from its context."""
    first_name = _word(draw)
    initial = draw.choice(string.ascii_uppercase) + "."
    given_names = draw.choice(
        [
            [],
            [],
            [first_name],
            [first_name],
            [first_name],
            [initial],
            [first_name, initial],
        ]
    )
    return _named(draw, _NAME_TEMPLATES, *given_names, _sample_surname(draw))


def _generate_recognisable_name(draw: random.Random) -> list[_Mention]:
    """Generate a name that is recognisable without context."""
    given_name = _sample_word(draw, "given")
    surname = _sample_surname(draw)
    initial = _word(draw)[0] + "."
    names = draw.choice(
        [
            *(
                [given_name, surname],
                [given_name, surname],
                [given_name],
                [given_name, initial, surname],
            ),
            [given_name, _sample_word(draw, "given", "surname"), surname],
            [_word(draw), _sample_word(draw, "surname")],
            [initial, _sample_word(draw, "surname")],
        ]
    )
    return _named(draw, _NEUTRAL_TEMPLATES * 2 + _NAME_TEMPLATES, *names)


def _generate_single_cued_name(draw: random.Random) -> list[_Mention]:
    """Generate a one-word name that occurs once, so that its context cue is the only signal."""
    return [
        (
            draw.choice([*_NAME_TEMPLATES, *["greeting _"] * 3]),
            _word(draw).title(),
            "name",
        )
    ]


def _generate_uncued_common_name(draw: random.Random) -> list[_Mention]:
    """Generate a single mention with a common first name and no context cue."""
    name = " ".join([_sample_word(draw, "given"), _word(draw)][: draw.randint(1, 2)])
    return [(draw.choice(_NEUTRAL_TEMPLATES), name.title(), "name")]


def _generate_noble_name(draw: random.Random) -> list[_Mention]:
    name = f"{_sample_word(draw, 'given').title()} {_sample_word(draw, 'particle')} {_sample_surname(draw).title()}"
    return [(draw.choice(_NEUTRAL_TEMPLATES), name, "name")] * (draw.random() < 0.3)


def _generate_email(draw: random.Random) -> list[_Mention]:
    name = _word(draw)
    address = (
        f"{name}{draw.choice(['', '.' + _word(draw), '.42'])}@{_word(draw)}.example"
    )
    obfuscated = address.replace("@", draw.choice(["(at)", "[at]"]))
    name_mentions = [("_", name.title(), "name")] * draw.randint(0, 2)
    return [
        ("_", address, "email"),
        *name_mentions,
        *[("_", obfuscated, "email")] * draw.randint(0, 1),
    ]


def _generate_phone_number(draw: random.Random) -> list[_Mention]:
    number = _number(draw, _PHONE_FORMATS)
    first_mention = draw.choice(
        [*[(draw.choice(_PHONE_TEMPLATES), number)] * 3, ("_", f"+44 {number}")]
    )
    # Only tokens with at least four digits are linked to their repeats by skip edges.
    repeats = [number, number.split()[-1]] * (
        sum(map(str.isdigit, number.split()[-1])) >= 4
    )
    repeats = [("_", value) for value in repeats if draw.random() < 0.5]
    return [(template, value, "phone") for template, value in (first_mention, *repeats)]


def _generate_card_number(draw: random.Random) -> list[_Mention]:
    prefix = _number(draw, ["4" + "9" * 14])
    number = next(
        prefix + check_digit
        for check_digit in string.digits
        if passes_luhn(prefix + check_digit)
    )
    formatted = draw.choice(["", " ", "-"]).join(re.findall("....", number))
    template, mask = draw.choice(
        [("card _", ""), ("_", "****"), ("_", "xxxx-xxxx-xxxx-")]
    )
    return [("_", formatted, "card"), (template, mask + number[-4:], "card")]


def _generate_topic(draw: random.Random) -> list[_Mention]:
    title = " ".join(
        _sample_affixed_name(draw, 0.1).title()
        for _ in range(draw.choice([1, 1, 2, 2, 3]))
    )
    templates = draw.choices(
        _NEUTRAL_TEMPLATES + _NON_PERSON_TEMPLATES, k=draw.choice([1, 1, 1, 2, 4, 12])
    )
    return [(template, title, None) for template in templates]


def _generate_non_person(draw: random.Random) -> list[_Mention]:
    """Generate a hard negative: a capitalised word or institution in a person-like context."""
    namesake = draw.choice(
        [
            _word(draw),
            _sample_surname(draw),
            _sample_word(draw, "given", "role", "body"),
        ]
    )
    namesake = draw.choice(
        [namesake, namesake, f"{_sample_word(draw, 'given')} {_sample_surname(draw)}"]
    )
    institution = f"{namesake} {_sample_word(draw, 'body', 'place', 'thing')}"
    job_title = f"{_word(draw)} {_sample_word(draw, 'role', 'addressee')}"
    word = _sample_word(
        draw, "addressee", "title", "role", "date", "body", "small", "article", "i"
    )
    template = draw.choice(
        [*_PERSON_TEMPLATES, *_NEUTRAL_TEMPLATES[:6], "greeting _", "greeting _"]
    )
    return [
        (
            template,
            draw.choice([institution, institution, job_title, word, word]).title(),
            None,
        )
    ]


def _generate_acronym(draw: random.Random) -> list[_Mention]:
    parts = (
        _word(draw)[: draw.randint(2, 4)].upper() for _ in range(draw.randint(1, 2))
    )
    return [(draw.choice(_PERSON_TEMPLATES), draw.choice("-- ").join(parts), None)]


def _generate_ambiguous_surname(draw: random.Random) -> list[_Mention]:
    """Generate a standalone surname as a negative, since it could be a common word or a place."""
    return [
        (draw.choice(_NEUTRAL_TEMPLATES), _sample_word(draw, "surname").title(), None)
    ]


def _generate_title_case_phrase(draw: random.Random) -> list[_Mention]:
    initials = [f"{_word(draw)[0]}."] * draw.choice([0, 0, 1, 2])
    words = [_sample_affixed_name(draw, 0.25)] * draw.choice([1, 1, 1, 3, 20])
    return [("_", " ".join(initials + words).title(), None)]


def _figure(draw: random.Random) -> list[_Mention]:
    formats, templates = draw.choice(
        [
            (
                _NUMBER_FORMATS,
                _NEUTRAL_TEMPLATES + _PHONE_TEMPLATES + _REFERENCE_TEMPLATES,
            ),
            (_NUMBER_FORMATS + _REFERENCE_FORMATS, _NEUTRAL_TEMPLATES),
            (_REFERENCE_FORMATS + _PHONE_FORMATS, _REFERENCE_TEMPLATES),
            (
                _REFERENCE_FORMATS + ("999 999 999", "99 99 99 99 99"),
                _NEUTRAL_TEMPLATES,
            ),
        ]
    )
    number = _number(draw, formats)
    return [
        (template, number, None)
        for template in draw.choices(templates, k=draw.choice([1, 1, 1, 3]))
    ]


def _generate_number_table(draw: random.Random) -> list[_Mention]:
    formats = draw.sample(_NUMBER_FORMATS[:5], draw.randint(1, 2))
    count = draw.choice([2, 3, 4, 6, 20])
    return [("_", " ".join(_number(draw, formats) for _ in range(count)), None)]


_MENTION_GENERATORS: tuple[Callable[[random.Random], list[_Mention]], ...] = (
    *(
        _generate_context_cued_name,
        _generate_context_cued_name,
        _generate_context_cued_name,
        _generate_single_cued_name,
        _generate_single_cued_name,
        _generate_recognisable_name,
        _generate_uncued_common_name,
        _generate_uncued_common_name,
    ),
    *(
        _generate_noble_name,
        _generate_email,
        _generate_phone_number,
        _generate_phone_number,
        _generate_card_number,
    ),
    *(
        _generate_topic,
        _generate_topic,
        _generate_topic,
        _generate_acronym,
        _generate_ambiguous_surname,
        _generate_title_case_phrase,
        _generate_title_case_phrase,
    ),
    *(
        _generate_non_person,
        _generate_non_person,
        _generate_non_person,
        _figure,
        _figure,
        _figure,
        _figure,
        _generate_number_table,
    ),
)


def _filled(template: str, draw: random.Random) -> str:
    """Render a template fragment with sampled words, randomising case and punctuation."""

    def fill_placeholder(match: re.Match) -> str:
        word = _word(draw) if match[0] == "*" else _sample_word(draw, match[0])
        word += draw.choice(["", "."]) if word in ABBREVIATIONS else ""
        should_capitalise = draw.random() < (
            0.8 if match[0] == "title" else 0.4 * (match.start() == 0)
        )
        return word.capitalize() if should_capitalise else word

    return re.sub(r"\S+", fill_placeholder, template)


def planted_example(text: str, draw: random.Random) -> tuple[str, list[Span]]:
    """Inject synthetic mentions between words and return the new text with all its PII spans."""
    boundaries = [0, *(match.end() for match in re.finditer(r"(?<![0-9)])[ \n]", text))]
    mentions = [
        mention for generator in _MENTION_GENERATORS for mention in generator(draw)
    ]
    draw.shuffle(mentions)
    output, spans, cursor = "", [], 0
    for offset, (template, value, kind) in zip(
        sorted(draw.choices(boundaries, k=len(mentions))), mentions
    ):
        template = (
            draw.choice(_TEMPLATE_PREFIXES) + template + draw.choice(_TEMPLATE_SUFFIXES)
        )
        left_context, right_context = (
            _filled(part, draw) for part in re.split(r"\b_\b", template)
        )
        # Insert a filler word so that the mention does not merge with the preceding text.
        output += (
            text[cursor:offset]
            + _word(draw)
            + draw.choice([" ", " ", ". "])
            + left_context
        )
        if kind:
            spans.append(Span(kind, len(output), len(output) + len(value)))
        separator = (
            ". "
            if text[offset : offset + 1].isupper()
            else draw.choice([" ", " ", ", ", ". "])
        )
        output += value + right_context + separator
        cursor = offset
    output += text[cursor:]
    return output, spans + find_pattern_spans(output)

"""A small synthetic dataset for training the PII tagger when no labelled data is available.

All names, addresses, numbers and keys are randomly generated. In templates, ``#`` is a digit, ``^`` an uppercase
letter or digit, ``~`` a hexadecimal digit, ``¤`` any letter or digit, and ``{name}`` a word of that category.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.storage import create_local_df

EXAMPLES_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"

_GIVEN_NAMES = """Adam Ahmed Alice Anna Carlos Charles Claire Daniel David Elena Elizabeth Emily Emma Fatima George Hans
Isabel James Jane Jean Jennifer John Jose Juan Julia Klaus Laura Linda Lucas Maria Marie Mark Mary Michael Mohammed
Olivia Paul Peter Pierre Priya Richard Robert Sarah Sofia Sophie Susan Thomas William Wei Yuki""".split()
_STREET_SUFFIXES = (
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Blvd Court".split()
)
_MONTHS = "January February March April May June July August September October November December".split()
_COMMON_WORDS = """the of and a to in is was for on with as at by it that this from are be or my our me you we not der die das
und zu le la les un une de du el los y que en key name number call born dot dear card token password""".split()
_SYLLABLES = """an ar be ble ca ch co de do ea el en er es fa ge gu ha he in ing is ja ke la li ly ma mo nd ne on or ou
pa que ra re ri sa sch sh st ta th ti tion tz un ve vi wa zu é è ñ ó ä ü""".split()

# Maps each PII kind to pairs of context prefixes (the empty string for none) and value templates.
PII_TEMPLATES = {
    "name": [
        (
            "Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sra.",
            "{Word}|{Given} {Word}|{Word} {Word}",
        ),
        (
            "my name is|signed by|written by|Name:|Regards,|Sincerely,",
            "{Given} {Word}|{Word} {Word}",
        ),
        (
            "|||Dear|contact",
            "{Given} {Word}|{Given} {Word}|{Given} {Initial}. {Word}|{Given} {Word}-{Word}",
        ),
    ],
    "address": [
        (
            "||lives at|Address:",
            "### {Word} {Street}|## {Word} {Street}|#### {Word} {Word} {Street}|# {Word} {Street}",
        ),
        (
            "|Adresse:",
            "## rue {Word}|## rue de {Word}|Calle {Word} ##|{Word} Straße ##",
        ),
    ],
    "contact": [
        (
            "||call|Tel:|phone",
            "(###) ###-####|###-###-####|###.###.####|+# (###) ###-####|+## ## #### ####",
        ),
        (
            "call|call me at|Tel:|phone|mobile|fax",
            "###-####|0### ### ####|0## #######|##########",
        ),
        (
            "||mail",
            "{word} [at] {word} [dot] com|{word}(at){word}.org|{word}.##@{word}#.{word}.com|{word}@{word}.net",
        ),
    ],
    "account": [
        (
            "|||card|Visa",
            "################|################|#### #### #### ####|####-####-####-####|###############",
        ),
        (
            "||IBAN",
            "DE## #### #### #### #### ##|GB##^^^^##############|FR## #### #### #### #### #### ###",
        ),
        ("||SSN|SSN:", "###-##-####"),
        (
            "passport|passport number|account number|customer number",
            "^########|#########",
        ),
    ],
    "birth_date": [
        (
            "born|born on|DOB:|date of birth:",
            "19##-0#-1#|1#/0#/19##|2#.0#.19##|{Month} 1#, 19##|2# {Month} 19##",
        ),
    ],
    "secret": [
        (
            "|||key",
            f"AKIA{'^' * 16}|AKIA{'^' * 16}|ghp_{'¤' * 36}|sk_live_{'¤' * 24}|AIza{'¤' * 35}|xoxb-{'¤' * 30}",
        ),
        (
            'password=|password:|passwd=|pwd=|password is|secret = "',
            f"{'~' * 18}|{'¤' * 9}#|{{Word}}##|{{word}}####",
        ),
        (
            'token=|token = "|api_key=|apikey:|secret=|Bearer',
            f"{'~' * 40}|{'~' * 32}|{'¤' * 24}|{'¤' * 48}",
        ),
    ],
}
# Hard negatives: text that resembles PII but is not.
NON_PII_TEMPLATES = (
    "#|##|###|19##|20##|#####|#,###|##.#|$##.##|##:##|## {word}|### ### ###|#.###.###|pages ###-###|19##-20##|"
    "version #.|v#.#.##|CC BY-SA #.0.|{Word} License, Version #.0|UTF-8|ISBN 978-#-###-#####-#|^^^-##|{word}=#|"
    "20##-0#-1#|on 1#/0#/20##|{Month} #, 20##|2# {Month} 19##|Chapter ## {Word}|(c) 20## {Word}|the {Street}|"
    "{Word} {Word}|the {Word} {Word} {Word}|{Word} {Word} Inc.|{Word} {Word} {Word} {Word} {Word} {Word} {Word}|"
    "by. {Word} {word}|by {Word} {word}|is {Word} {Word}|{word}{word}{word}|{Word}{word}|({word})|{word}'s|-|"
    "Yes. {Word} {word}|No. {Word}|Fig. {Word} {word}|So. {Word}. {Word}|Well. {Word} {word}|The {Word} {word}|"
    "https://{word}.com/{word}/####|www.{word}.org|{word}_{word}|{word}-{word}|{word}.{word}|{word},{word}|"
    f"commit {'~' * 40}|sha256 {'~' * 64}"
)
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "¤": string.ascii_letters + string.digits,
}


def generate_labelled_examples(
    spark: SparkSession, count: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``EXAMPLES_SCHEMA``: synthetic prose mixed with PII and hard negatives."""
    rng = random.Random(seed)
    return create_local_df(
        spark, (_generate_line(rng) for _ in range(count)), EXAMPLES_SCHEMA
    )


def generate_word(rng: random.Random) -> str:
    """Generate a pseudoword from random syllables, occasionally a very long one."""
    n_syllables = rng.randint(1, 4) if rng.random() < 0.85 else rng.randint(5, 11)
    return "".join(rng.choices(_SYLLABLES, k=n_syllables))


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate a mix of common words and pseudowords, with punctuation and capitalization."""
    words, capitalize = [], rng.random() < 0.5
    for _ in range(n_words):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.35 else generate_word(rng)
        punctuation = rng.choices(["", ",", "."], [8, 1, 1])[0]
        words.append((word.capitalize() if capitalize else word) + punctuation)
        capitalize = punctuation == "."
    return " ".join(words)


def _fill_template(rng: random.Random, templates: str) -> str:
    vocabularies = {
        "{Given}": _GIVEN_NAMES,
        "{Street}": _STREET_SUFFIXES,
        "{Month}": _MONTHS,
        "{Initial}": string.ascii_uppercase,
    }

    def fill_placeholder(match: re.Match) -> str:
        if choices := (_ALPHABETS | vocabularies).get(match[0]):
            return rng.choice(choices)
        return (
            generate_word(rng).capitalize()
            if match[0] == "{Word}"
            else generate_word(rng)
        )

    return re.sub(r"[#^~¤]|\{\w+\}", fill_placeholder, rng.choice(templates.split("|")))


def _generate_line(rng: random.Random) -> tuple[str, list[dict]]:
    text = ""
    spans = []
    is_uppercase = rng.random() < 0.2
    for _ in range(rng.randint(1, 5)):
        draw = rng.random()
        if draw < 0.25:
            kind = rng.choice(list(PII_TEMPLATES))
            prefixes, templates = rng.choice(PII_TEMPLATES[kind])
            prefix = rng.choice(prefixes.split("|"))
            value = _fill_template(rng, templates)
            text += (
                prefix if prefix.endswith(("=", '"')) or not prefix else prefix + " "
            )
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value + (
                '"' if prefix.endswith('"') else rng.choice(["", "", "", ",", "."])
            )
        elif draw < 0.45:
            text += _fill_template(rng, NON_PII_TEMPLATES)
        elif draw < 0.5:
            repeated_word = generate_prose(rng, 1)
            text += " ".join([repeated_word] * rng.randint(2, 40))
        else:
            prose = generate_prose(rng, rng.randint(1, 9))
            text += prose.upper() if is_uppercase else prose
        text += " "
    return text.rstrip(), spans

"""Synthetic labelled sentences for training the default PII model, generated from format templates.

All values are random, so no real personal data is needed or stored. In a template, ``#`` is a
digit, ``?`` a lowercase letter, ``^`` an uppercase letter, ``~`` a hexadecimal digit and ``*`` any
letter or digit. A trailing ``√`` is a valid Luhn check digit for the preceding digits,
and a trailing ``×`` an invalid one. Names in braces are placeholders for a value of that type.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from tallywell.llm.pii_patterns import Span, is_card_number

# Word lists that templates can reference by name.
_WORD_LISTS = {
    "given": """
        Adam Ahmed Alex Ali Alice Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Brian Carlos
        Carmen Charles Chen Chris Claire Daniel David Diego Elena Elizabeth Emily Emma Eric Fatima
        Francisco George Hans Helen Isabel Ivan James Jane Javier Jean Jennifer Jessica John José
        Joseph Juan Julia Karen Kevin Klaus Laura Linda Lisa Lucas Luis Manuel Maria Marie María
        Martin Mary Matthew Michael Michelle Miguel Mohammed Nancy Nicolas Olga Olivia Omar Pablo
        Patricia Paul Pedro Peter Pierre Priya Rachel Raj Richard Robert Sara Sarah Sofia Sophie
        Stefan Steven Susan Thomas Ursula Wei William Wolfgang Yuki
        """.split(),
    "month": """
        January February March April May June July August September October November December
        """.split(),
    "common": """
        a an and are as at be by call card contact dear for from has in is it key my name no not of
        on or password phone secret that the this to token was with de der die el en et la le und
        """.split(),
}

# Maps each PII kind to (prefix templates, value templates).
_FORMATS_BY_KIND = {
    "mailbox": (
        ("", "", "", "mailto:", "email: ", "<"),
        (
            "{word}@{word}.???",
            "{word}.##@{word}#.{word}.???",
            "{name}.{name}@{word}.??",
            "{word}_{word}#+{word}@{word}-{word}.??.??",
            "{word} [at] {word} [dot] ???",
            "{word}.{word}(at){word}.??",
            "{word}## (at) {word} (dot) ??",
        ),
    ),
    "host": (
        ("", "", "", "ip=", "from ", "http://"),
        (
            "{byte}.{byte}.{byte}.{byte}",
            "10.{byte}.#.{byte}",
            "2###:~~~~:~~~~:~~~:~~~~:~~:~~~~:~~~~",
            "fe80::~~~~:~~~~:~~~~",
        ),
    ),
    "account": (
        ("", "", "", "card ", "no. "),
        (
            "###############√",
            "###############√",
            "#### #### #### ###√",
            "####-####-####-###√",
            "#### ###### ####√",
            "^^####################",
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
        ),
    ),
    "telephone": (
        ("", "", "", "tel. ", "phone: ", "call ", "on ", "at "),
        (
            "+# (###) ###-####",
            "+## ## #### ####",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    "ssn": (("", "", "SSN ", "ssn: "), ("###-##-####",)),
    "secret": (
        (
            'token = "',
            'api_key = "',
            "token = ",
            "secret: ",
            "password=",
            "Bearer ",
            "key: '",
        ),
        (
            "#" + "~" * 31,
            "~" * 39 + "#",
            "*" * 12 + "#" + "*" * 11,
            "??_#" + "*" * 24,
            "^?#****#**",
            "?#" + "*" * 16,
        ),
    ),
    "person": (
        (
            "Mr. ",
            "Mrs. ",
            "Ms ",
            "Dr. ",
            "Prof. ",
            "Herr ",
            "Frau ",
            "Mme ",
            "Sra. ",
            "name is ",
        ),
        ("{name}", "{name} {name}", "{name} {name}-{name}", "{name} {name} {name}"),
    ),
    "address": (
        ("", "", "", "at ", "address: "),
        (
            "{byte} {name} Street",
            "{byte} {name} {name} Road",
            "#### {name} Avenue",
            "{byte}^ {name} Lane",
            "{name}straße {byte}",
            "{byte} rue ?? {name}",
            "{byte}, avenue {name} {name}",
            "Calle {name} {byte}",
            "Avenida ?? ?? {name}, {byte}",
        ),
    ),
    "birthdate": (
        ("born ", "born on ", "DOB: ", "date of birth: ", "geboren am "),
        (
            *("19##-0#-##", "20##-0#-##", "0#/##/19##", "##/##/20##", "##.##.19##"),
            *("{month} {day}, 19##", "{day} {month} 19##"),
        ),
    ),
}

# Extra (kind, prefixes, values) cases for values that need a more explicit prefix, or none at all.
_SPECIAL_CASES = (
    ("secret", ("",), ("AKIA^#^^^^^#^^^^^^#^", "ghp_#" + "*" * 35)),
    (
        "secret",
        (
            "password: ",
            "Password: ",
            "my password is ",
            "password = ",
            "passphrase: ",
            "pwd=",
        ),
        ("{word}", "{word}{word}{word}", "{name}{name}", "{name}##", "{word}#{word}"),
    ),
    (
        "person",
        ("", "", "", "", "by ", "or ", "and ", "Contact "),
        (*["{given} {name}"] * 12, "{given} ^. {name}", "{given} {name}-{name}"),
    ),
    ("person", ("Dear ", "Name: ", "signed by ", "Regards, "), ("{name} {name}",)),
    (
        "account",
        ("account no. ", "account number ", "card number: "),
        ("#" * 10, "#" * 16),
    ),
)
_CASES = (
    *((kind, *formats) for kind, formats in _FORMATS_BY_KIND.items()),
    *_SPECIAL_CASES,
)

# Hard negatives that resemble PII: amounts, dates, versions, references and hashes.
_NON_PII_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "######",
        "########",
        "#.#",
        "#.#.",
        "##.##",
        "#.##########",
    ),
    *(
        "#,###,###",
        "$#,###.##",
        "##%",
        "## ### ###",
        "# ## ### #",
        "## ## ##",
        "###-###",
    ),
    *(
        "20##-0#-##",
        "##/##/20##",
        "##.##.19##",
        "##:##:##",
        "19##-20##",
        "20##-0#-## ##:##",
    ),
    *(
        "v#.#.#",
        "#.##.#",
        "version #.#",
        "#.##.###.9##",
        "#.#.#.#.#",
        "^^-^^ #.#",
        "{word}#",
    ),
    *(
        "ISBN 978-#-###-#####-#",
        "p. ###",
        "[##]",
        "(20##)",
        "@{word}",
        "^^^-####",
        "# + ## = ##",
    ),
    *(
        "commit " + "~" * 40,
        "md5 " + "~" * 32,
        "{word}_##.???",
        "{word} = ##",
        "token = ##",
    ),
    *(
        "https://{word}.???/{word}/####",
        "Dr. {word}",
        "{word} [at] {word}",
        "###x###",
        "##th",
    ),
    *(
        "{numbers}",
        "{numbers}",
        "{numbers}",
        "19## 20## 20## 20##",
        "+#",
        "+# ## ##",
        "+##.#%",
    ),
    *("id " + "~" * 8, "{word} " + "~" * 20, "(#)", "(###) {word}"),
    *("born in 19##", "born ## {word}", "19##-0#-##", "0#/##/19##", "on 20##-0#-##"),
    *(
        "###############×",
        "order ###############×",
        "#### #### #### ###×",
        "ref ###########×",
    ),
    *(
        "### ### ####",
        "{month} {day}, 20##",
        "on {month} {day}, 19##",
        "{day} {month} 20##",
    ),
    *("{name} {name}", "the {name} {name}", "{name} {name} {name}", "on {name} Street"),
    *("the password {word}", "{word} is {name}", "{word}: {word}", "{name}{name}"),
    *("is {word}{word}", "{word}{word}{word}", "{word}" * 9),
)

_PLACEHOLDER_CHARSETS = {
    "#": digits,
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "~": digits + "abcdef",
    "*": digits + ascii_letters,
}
_PLACEHOLDER = re.compile(r"\{\w+\}|[#?^~*]")
_SUFFIXES = (
    "",
    "",
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    ")",
    '"',
    "!",
    "!!",
    "...",
    "***",
    "$$$",
    " |",
)


def _drawn(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        name = match[0].strip("{}")
        if choices := _PLACEHOLDER_CHARSETS.get(name) or _WORD_LISTS.get(name):
            return rng.choice(choices)
        if name in ("byte", "day"):
            return str(rng.randrange(256) if name == "byte" else rng.randint(1, 31))
        if name == "numbers":
            limit = 10 ** rng.choice((1, 2, 3, 5, 6))
            return " ".join(
                str(rng.randrange(limit)) for _ in range(rng.randint(3, 12))
            )
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 12)))
        return word.capitalize() if name == "name" else word

    text = _PLACEHOLDER.sub(fill_placeholder, template)
    if text.endswith(("√", "×")):
        candidates = [text[:-1] + digit for digit in digits]
        return rng.choice(
            [
                number
                for number in candidates
                if is_card_number(number) == (text[-1] == "√")
            ]
        )
    return text


def _generate_filler_text(rng: random.Random, max_words: int) -> str:
    """Generate random words, each followed by a space, occasionally in upper or title case."""
    templates = (
        "{word} ",
        "{word} ",
        "{common} ",
        "{common} ",
        "{word}, ",
        "{word}. {name} ",
    )
    text = _drawn("".join(rng.choices(templates, k=rng.randint(0, max_words))), rng)
    return rng.choice(
        [str, str, str, str.capitalize, str.capitalize, str.title, str.upper]
    )(text)


def _generate_private_key(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "-----BEGIN PRIVATE KEY-----\n", []
    for alphabet in rng.sample(
        [ascii_letters, *[ascii_letters + digits + "+/"] * 3], 3
    ):
        spans.append(Span("secret", len(text), len(text) + 64))
        text += "".join(rng.choices(alphabet, k=64)) + "\n"
    return text + "-----END PRIVATE KEY-----", spans


def _generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    if rng.random() < 0.01:
        return _generate_private_key(rng)
    text, spans = _generate_filler_text(rng, 4), []
    for _ in range(rng.choice((0, 1, 1, 1, 2, 2, 3))):
        if rng.random() < 0.4:
            text += _drawn(rng.choice(_NON_PII_FORMATS), rng)
        else:
            ((kind, *template_groups),) = rng.choices(
                _CASES, [len(templates) + 1 for _, _, templates in _CASES]
            )
            prefix, value = (
                _drawn(rng.choice(templates), rng) for templates in template_groups
            )
            text += prefix + value
            spans.append(Span(kind, len(text) - len(value), len(text)))
        text += rng.choice(_SUFFIXES) + " "
    ending = rng.choice(("", "{word}", "{common} {word}.", "{word} {name}"))
    return (text + _drawn(ending, rng)).rstrip(), spans


def generate_examples(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Generate sentences labelled with their PII spans. Deterministic for a given seed."""
    rng = random.Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]

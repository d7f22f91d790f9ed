"""Patterns for detecting PII and secrets, as Java regular expressions without capturing groups."""

from __future__ import annotations

from typing import NamedTuple


class PiiPattern(NamedTuple):
    """A PII pattern: a ``lead`` prefix, preserved because it only identifies the type, and the sensitive ``value``.

    ``cue`` is a much cheaper prefilter that matches every text the full pattern matches. It must start
    with one of ``_PREFILTER_START_CHARS``, and is just three digits for most numeric types.
    """

    lead: str
    value: str
    cue: str = r"\d{3}"


# Digits are enumerated because Java checks listed characters with one table lookup, but ranges one by one.
_PREFILTER_START_CHARS = "[0123456789@=:+_ABJ-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_NUMBER_END = r"(?!\w|[.,-]\d)"
_SECRET_NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key|(?:access|secret|private)[_-]?key)"

# Order matters: if two patterns match at the same position, the earlier one takes precedence.
PII_PATTERNS = {
    "email": PiiPattern(
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        "@",
    ),
    "secret": PiiPattern(
        rf"{_SECRET_NAME}[\"']?+[ \t]{{0,8}}+(?:=[ \t]{{0,8}}+[\"']?+|:[ \t]{{0,8}}+(?:[\"']|(?=\S{{0,64}}\d)))",
        r"(?=[^\s\"']{0,5}[A-Za-z0-9])[^\s\"',;]{5,}[^\s\"',;.]",
        rf"[=:](?<={_SECRET_NAME}[\"']?[ \t]{{0,8}}.)",
    ),
    "credential": PiiPattern(
        r"A[KS]IA(?=[A-Z0-9]{16})|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|sk-(?=\w{20})|AIza|eyJ|Bearer ",
        r"[\w.+/=-]{15,}[\w=]",
        r"A[KS]IA|AIza|Bearer |[_J-](?<=gh._|xox.-|[sr]k[_-]|eyJ)",
    ),
    "private key": PiiPattern(
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,4}+",
        r"[A-Za-z0-9+/=\s]{32,}+",
        "BEGIN ",
    ),
    "iban": PiiPattern(
        r"[A-Z]{2}",
        r"\d\d(?=[ A-Z]{0,6}\d{3})(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)(?!\w)",
    ),
    "hex key": PiiPattern(
        "",
        r"(?=\d{0,31}[a-fA-F])(?=[a-fA-F]{0,31}\d)[0-9a-fA-F]{32,}+(?!\w)",
        r"\d(?:\p{XDigit}{8}|(?<=\p{XDigit}{8}))",
    ),
    "card": PiiPattern(
        "",
        rf"(?<!\d[.,])(?:\d{{14,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}){_NUMBER_END}",
    ),
    "national id": PiiPattern("", rf"\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}"),
    "ipv4": PiiPattern(
        "", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)", r"\d\.\d{1,3}\.\d"
    ),
    "ipv6": PiiPattern(
        "",
        rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})(?![\w:])",
        rf":{_HEXTET}:",
    ),
    "phone": PiiPattern(
        r"(?:\+\d{1,3}[ .-]|\+\d(?=\()|\+\d\d(?=\d{7}))?",
        r"(?:\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
        rf"|(?<=\+\d{{1,3}}[ .-]?)(?:\(\d{{1,4}}\) ?)?\d(?:[ .-]?\d){{6,10}}){_NUMBER_END}",
        r"\d{3}|\+\d",
    ),
}

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma Olivia "
    "Alice Anna Jane Laura Julia Maria Sophie Monika Ursula Sabine Camille Chloé Nathalie Carmen Lucía",
    (
        "Latin",
        "male",
    ): "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Paul "
    "Peter George Bob Klaus Jürgen Wolfgang Stefan Pierre Jacques François Philippe José Carlos Javier Miguel",
    (
        "Cyrillic",
        "female",
    ): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
    (
        "Cyrillic",
        "male",
    ): "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Павел",
    ("Greek", "female"): "Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα",
    (
        "Greek",
        "male",
    ): "Γιώργος Γιάννης Δημήτρης Νίκος Κώστας Παναγιώτης Χρήστος Βασίλης",
}
# Honorifics that precede a name.
FEMALE_TITLE = r"(?:Mrs|Ms|Mme|Sra)\.?|Miss|Madame|Frau|Señora|[Гг]оспожа|[Κκ]υρία"
OTHER_TITLE = r"(?:Mr|Dr|Prof)\.?|Monsieur|Herr|Señor|[Гг]осподин|[Κκ]ύριος"

WORD_START = r"(?<![\p{L}\p{N}])"
NAME_WORD = (
    r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}+(?:-\p{Lu}\p{Ll}{1,30}+)?(?![\p{L}\p{N}])"
)
ANY_PII_PATTERN = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})" for pattern in PII_PATTERNS.values()
)
# No PII match starts with a lowercase word followed by another word, so one lookahead rules out most words.
IDENTIFIER = rf"(?!\p{{Ll}}++[.,]? \p{{L}})(?:{ANY_PII_PATTERN})"
IDENTIFIER_PREFILTER = f"(?={_PREFILTER_START_CHARS})(?:{'|'.join(dict.fromkeys(pattern.cue for pattern in PII_PATTERNS.values()))})"

_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
PERSON = (
    rf"(?=[\p{{Lu}}гκ]){WORD_START}(?:(?:{FEMALE_TITLE}|{OTHER_TITLE}) {NAME_WORD}(?: {NAME_WORD})?"
    rf"|(?=\p{{L}}++ \p{{Lu}})(?:(?:{_GIVEN_NAME}) ){{1,3}}(?:\p{{Lu}}\. )?{NAME_WORD})"
)

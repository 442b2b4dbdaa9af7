"""Java regular expressions for detecting PII and credentials in text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)


class EntityPattern(NamedTuple):
    """A pattern for one entity format. ``label`` matches the non-sensitive prefix before ``value``."""

    kind: str
    label: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_COUNTRY_CODE = r"\+(?:[17]|\d{3}(?=[ -])|\d\d)[ .-]?"
_CREDENTIAL = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"

# Order matters: the first matching pattern takes precedence.
ENTITY_PATTERNS = [
    EntityPattern(
        "email", "", r"[\pL\pN][\pL\pN._%+-]{0,63}+@(?:[\pL\pN-]{1,63}\.){1,8}\pL{2,24}"
    ),
    EntityPattern(
        "secret",
        _CREDENTIAL + r"""["']? {0,3}[=:] {0,3}["']?""",
        r"""(?=[^\s"',;]{0,255}\d)[^\s"',;]{5,4095}[^\s"',;.)]""",
    ),
    EntityPattern("secret", "A[KS]IA", "[A-Z0-9]{16}"),
    EntityPattern(
        "secret",
        "gh[pousr]_|sk-|sk_live_|xox[abps]-",
        r"(?=[\w-]{0,255}\d)[\w-]{20,255}",
    ),
    EntityPattern(
        "iban",
        "",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4} ?\d{4}(?: ?[A-Z0-9]{4}){1,5}(?: ?\d{1,3})?",
    ),
    EntityPattern("card", "", r"(?:2[2-7]|35|4\d|5[1-5]|6[0245])\d\d(?:[ -]?\d{4}){3}"),
    EntityPattern("card", "", r"3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
    ),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern("phone", _COUNTRY_CODE, r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"),
]

# Common given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily "
    "Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía "
    "Margaret Maria Marie Mary María Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia "
    "Sophie Susan Ursula",
    (
        "Latin",
        "male",
    ): "Ahmed Andreas Andrew Antonio Carlos Charles Daniel David Francisco "
    "François George Hans Jacques James Javier John Joseph José Juan Jürgen Klaus Louis Luis "
    "Manuel Matthew Michael Miguel Nicolas Paul Pedro Peter Philippe Pierre Richard Robert Stefan "
    "Thomas William Wolfgang",
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Honorifics in English, German, French, Spanish, Russian and Greek.
_TITLE = (
    r"(?:(?:Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Sr|Sra|Srta)\.?|Herr|Herrn|Frau|Monsieur|Madame|Señora?"
    r"|[Гг]осподин|[Гг]оспожа|[Κκ]ύριος|[Κκ]υρία) "
)
_NAME = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}{1,30}"
_GIVEN_NAME = "|".join(" ".join(GIVEN_NAMES.values()).split())
# The lookahead rejects most words before the expensive alternation is evaluated.
_PERSON = (
    rf"(?=\pL{{2,12}}+\.? \p{{Lu}})(?:(?:{_TITLE}){{1,3}}|(?:{_GIVEN_NAME}) (?:\p{{Lu}}\. )?)"
    rf"{_NAME}(?:[ -]{_NAME}){{0,2}}"
)

_BEFORE = r"(?<![\pL\pN])(?:"
_AFTER = r")(?![\pL\pN])"
_ANY_ENTITY_PATTERN = "|".join(
    f"(?:{pattern.label})(?:{pattern.value})" for pattern in ENTITY_PATTERNS
)
# These two single-character prefilters cheaply reject most texts and match positions.
_ENTITY_PREFILTER = r"[\d@:A](?<!A(?![KS]IA))"
_ANY_PERSON = rf"(?=[A-Z\u0370-\u04FF]){_BEFORE}{_PERSON}{_AFTER}"


def has_mention(text: Column) -> Column:
    """Return whether ``text`` contains any entity mention; false for null."""
    has_pattern_match = text.rlike(_ENTITY_PREFILTER) & text.rlike(
        f"{_BEFORE}{_ANY_ENTITY_PATTERN}{_AFTER}"
    )
    return coalesce(has_pattern_match | text.rlike(_ANY_PERSON), lit(False))


def mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all entity mentions in ``text``.

    Person names are detected by a leading title or known given name. Each word of a detected name
    is then matched anywhere in the text, so a later standalone surname is also found.
    """
    person_mentions = regexp_extract_all(text, lit(_ANY_PERSON), 0)
    without_titles = regexp_replace(
        array_join(person_mentions, " "), rf"(?<!\pL){_TITLE}", ""
    )
    names = array_distinct(regexp_extract_all(without_titles, lit(_NAME), 0))
    return concat(
        lit(_BEFORE), concat_ws("|", lit(_ANY_ENTITY_PATTERN), names), lit(_AFTER)
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a ``(kind, label, value)`` struct; unmatched mentions default to names."""
    candidates = []
    for kind, label, value in [*ENTITY_PATTERNS, EntityPattern("name", "", "(?s).*")]:
        anchored_pattern = f"^({label})({value})$"
        label, value = (
            regexp_extract(mention, anchored_pattern, group) for group in (1, 2)
        )
        fields = lit(kind).alias("kind"), label.alias("label"), value.alias("value")
        candidates.append(when(mention.rlike(anchored_pattern), struct(*fields)))
    return coalesce(*candidates)

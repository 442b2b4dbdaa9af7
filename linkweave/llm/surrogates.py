"""Pseudonymize personal data with realistic surrogates, using only built-in Spark functions.

Mentions are normalized to *entities*, so ``(202) 555-0143`` and ``202.555.0143`` are the same
entity. Each entity gets a surrogate of the same kind, seeded by an HMAC of the entity. A candidate
that collides with a real entity or another surrogate is rejected and regenerated. The surrogate is
then formatted to match each mention. The mapping is therefore one-to-one across the corpus.
"""

import hashlib
import hmac
import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    count_if,
    flatten,
    get,
    greatest,
    left,
    lit,
    lower,
    lpad,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    row_number,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from linkweave.llm.entities import (
    GIVEN_NAMES,
    has_mention,
    mention_pattern,
    parse_mention,
)
from linkweave.llm.storage import working_tables
from linkweave.llm.texts import temp_column_name, with_struct_fields
from linkweave.operators.skew import Lookup, salted_join
from linkweave.sources.scratch import ScratchSpace, materialize

MAX_ATTEMPTS = 64

# After this many collisions, assume a short format is running out of values and widen it.
_ATTEMPTS_PER_WIDTH = 4
_NUMERIC_KINDS = ["card", "iban", "phone", "ssn"]
_ENTITY_KEY = ["entity", "kind"]

# Replacement alphabet for each character class. The first matching class takes precedence.
_ALPHABETS = {
    r"\pN": string.digits,
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsHan}": "".join(map(chr, range(0x4E00, 0x4F00))),
    r"\pL": string.ascii_lowercase,
}
# Consonants and vowels used to generate synthetic names, by script.
_CONSONANTS_AND_VOWELS = {
    r"\p{IsCyrillic}": ("бвгдзклмнпрстф", "аеиоу"),
    r"\p{IsGreek}": ("βγδζθκλμνπρτφχ", "αεηιο"),
    "": ("bdfghklmnprstvz", "aeiou"),
}
# Suffixes that indicate the gender of a Russian, Greek, Polish, Czech or Romance name.
_GENDERED_ENDING = (
    r"(?<=..)((?:ов|ев|ин)а?|ск(?:ий|ая)|[οηαόήά]ς|[οό][υύ]|sk[ia]|ová|[aoаяαη])$"
)


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """Replace each entity mention in ``text`` with a surrogate and add ``n_replaced``.

    Entities are names, email and IP addresses, phone, card, IBAN and social security numbers, and
    credentials. Numbers that fail the Luhn check are not treated as cards. Surrogates preserve the
    mention's script, case and punctuation. Cards and IBANs get valid check digits, and names keep
    the gender inferred from their suffix or a list of given names. Results depend only on
    ``secret`` and the set of entities. On a collision, the entity that sorts first keeps its
    candidate.

    Texts that are null, empty or have no mentions are unchanged and never shuffled. Texts are never
    truncated, duplicate rows are rewritten identically, and ``doc_id`` is not used. Empty input
    produces empty output.
    """
    key = hashlib.sha256(secret.encode()).digest()
    text = col("text")
    row_id_col = temp_column_name()
    replacements_col = temp_column_name()
    count_col = temp_column_name()
    matched_docs = materialize(
        docs.where(has_mention(text)).withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    with working_tables(docs.sparkSession) as scratch:
        mentions = scratch.save(
            _extract_mentions(matched_docs.select(col(row_id_col).alias("row"), "text"))
        )
        entities = scratch.save(mentions.select(*_ENTITY_KEY).dropna().distinct())
        sorted_replacements = sort_array(collect_list(struct("place", "written")))[
            "written"
        ]
        replacements = materialize(
            salted_join(
                mentions,
                Lookup(_assign_surrogates(entities, key, scratch), _ENTITY_KEY, "left"),
            )
            .withColumn("written", concat("label", _format_surrogate()))
            .groupBy(col("row").alias(row_id_col))
            .agg(
                sorted_replacements.alias(replacements_col),
                count("entity").alias(count_col),
            )
        )
    interleaved = zip_with(
        split(text, mention_pattern(text)), replacements_col, lambda a, b: array(a, b)
    )
    rewritten_docs = matched_docs.join(replacements, row_id_col).withColumns(
        {"text": array_join(flatten(interleaved), ""), "n_replaced": col(count_col)}
    )
    unmatched_docs = docs.where(~has_mention(text)).withColumn(
        "n_replaced", lit(0).cast("long")
    )
    return unmatched_docs.unionByName(
        rewritten_docs.drop(row_id_col, replacements_col, count_col)
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return ``(row, place, kind, label, value, entity)`` for each mention.

    ``entity`` is null for false positives.
    """
    matches = regexp_extract_all("text", mention_pattern(col("text")), 0)
    mentions = texts.select("row", posexplode_outer(matches).alias("place", "mention"))
    kind, value = col("kind"), col("value")
    number = regexp_replace(value, "[^A-Z0-9]", "")
    entity = (
        when((kind == "card") & ~_passes_luhn(number), None)
        .when(kind.isin(_NUMERIC_KINDS), number)
        .when(kind == "secret", value)
        .otherwise(lower(value))
    )
    parsed = with_struct_fields(mentions, parse_mention(col("mention")))
    return parsed.drop("mention").withColumn("entity", entity)


def _assign_surrogates(
    entities: DataFrame, key: bytes, scratch: ScratchSpace
) -> DataFrame:
    """Assign each entity a unique ``surrogate``. Only given names may map to a real entity."""
    name_mapping = _build_given_name_mapping(key)
    name_lookup = map_from_arrays(
        lit(list(name_mapping)), lit(list(name_mapping.values()))
    )
    is_given_name = (col("kind") == "name") & col("entity").isin(*name_mapping)
    assigned = [
        entities.where(is_given_name).withColumn(
            "surrogate", name_lookup[col("entity")]
        )
    ]
    reserved = [entities.select("kind", col("entity").alias("surrogate"))]
    pending = entities.where(~is_given_name)

    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        asc_nulls_first("entity")
    )
    is_free = (row_number().over(collision_window) == 1) & ~col("surrogate").isin(
        *name_mapping
    )
    for attempt in range(MAX_ATTEMPTS):
        seed = _hmac(key, concat_ws(":", lit(attempt), "kind", "entity"))
        candidates = pending.withColumn("seed", xxhash64(seed)).select(
            *_ENTITY_KEY,
            _generate_surrogate(attempt // _ATTEMPTS_PER_WIDTH).alias("surrogate"),
        )
        combined = candidates.unionByName(
            reduce(DataFrame.union, reserved), allowMissingColumns=True
        )
        checked, metrics = scratch.save_measured(
            combined.withColumn("is_free", is_free).where(col("entity").isNotNull()),
            n_rejected=count_if(~col("is_free")),
        )
        assigned.append(checked.where("is_free").drop("is_free"))
        if not metrics["n_rejected"]:
            return reduce(DataFrame.unionByName, assigned)
        reserved.append(assigned[-1].select("kind", "surrogate"))
        pending = checked.where(~col("is_free")).select(*_ENTITY_KEY)
    raise RuntimeError(
        f"{metrics['n_rejected']} entities found no free surrogate in their format"
    )


def _build_given_name_mapping(key: bytes) -> dict[str, str]:
    """Build a keyed cyclic permutation of the known given names within each script and gender."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names.lower().split(), key=lambda x: hmac.digest(key, x.encode(), "sha256")
        )
        mapping.update(zip(shuffled, [*shuffled[1:], shuffled[0]]))
    return mapping


def _hmac(key: bytes, message: Column) -> Column:
    """Compute HMAC-SHA-256 as specified in RFC 2104."""
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        padded_key = bytes(byte ^ pad for byte in key.ljust(64, b"\0"))
        digest = unhex(sha2(concat(lit(padded_key), digest), 256))
    return digest


def _generate_surrogate(extra_width: int) -> Column:
    """Generate a pseudorandom value from ``seed`` with the same kind and format as ``entity``."""
    entity = col("entity")
    padded = concat(repeat(left(entity, lit(1)), extra_width), entity)
    email_prefix, tld = (regexp_extract(padded, r"^(.*)(\.[^.]*)$", n) for n in (1, 2))
    surrogates_by_kind = {
        "email": concat(_randomize_characters(email_prefix), tld),
        "secret": _randomize_characters(padded),
        "ipv6": _randomize_characters(entity),
        "ipv4": _generate_ipv4(entity, same_widths=not extra_width),
        "phone": concat(
            _random_character("23456789", -1),
            _randomize_characters(substr(padded, lit(2))),
        ),
        "ssn": concat(
            _random_character("12345", -1),
            _randomize_characters(substr(entity, lit(2))),
        ),
        "card": _generate_card_number(entity),
        "iban": _generate_iban(entity),
        "name": _name(entity, extra_width),
    }
    return coalesce(
        *(
            when(col("kind") == kind, surrogate)
            for kind, surrogate in surrogates_by_kind.items()
        )
    )


def _random_int(bound: Column | int, position: Column | int) -> Column:
    return pmod(xxhash64("seed", lit(position)), bound).cast("int")


def _random_character(alphabet: Column | str, position: Column | int) -> Column:
    alphabet = lit(alphabet)
    return substr(alphabet, _random_int(F.length(alphabet), position) + 1, lit(1))


def _map_characters(
    text: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return array_join(transform(split(text, ""), replace), "")


def _randomize_characters(text: Column) -> Column:
    """Randomize each letter and digit within its character class, keeping hex strings valid."""
    is_hexadecimal = text.rlike(r"^(?=.*[\d:])[\p{XDigit}:-]+$")

    def randomize_character(character: Column, position: Column) -> Column:
        alphabet = coalesce(
            when(character.rlike("[a-fA-F]") & is_hexadecimal, "abcdef"),
            *(
                when(character.rlike(pattern), letters)
                for pattern, letters in _ALPHABETS.items()
            ),
        )
        return coalesce(
            _match_case(character, _random_character(alphabet, position)), character
        )

    return _map_characters(text, randomize_character)


def _match_case(reference: Column, character: Column) -> Column:
    return when(reference.rlike(r"\p{Lu}"), upper(character)).otherwise(character)


def _generate_ipv4(address: Column, same_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        low, high = lit(1), lit(255)
        if same_widths:
            limits = lit([1, 10, 100, 255])
            low = get(limits, F.length(octet) - 1)
            high = get(limits, F.length(octet))
        return (low + _random_int(high - low, position)).cast("string")

    return array_join(transform(split(address, r"\."), randomize_octet), ".")


def _generate_card_number(number: Column) -> Column:
    """Generate a card number with the same leading (network) digit and a valid Luhn check digit."""
    payload = concat(
        left(number, lit(1)), _randomize_characters(substr(number, lit(3)))
    )
    candidates = zip_with(
        array_repeat(payload, 10), lit(list(string.digits)), lambda a, b: concat(a, b)
    )
    return get(F.filter(candidates, _passes_luhn), 0)


def _passes_luhn(number: Column) -> Column:
    return call_function("luhn_check", number)


def _generate_iban(number: Column) -> Column:
    """Generate an IBAN with the same country code and valid ISO 7064 MOD 97-10 check digits."""
    country = left(number, lit(2))
    account = _randomize_characters(substr(number, lit(5)))

    def update_remainder(acc: Column, character: Column) -> Column:
        return concat(acc.cast("string"), conv(character, 36, 10)).cast("int") % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _name(name: Column, extra_width: int) -> Column:
    """Generate a pronounceable name in the same script, preserving any gendered suffix."""
    suffix = regexp_extract(name, _GENDERED_ENDING, 1)
    alphabets = coalesce(
        *(
            when(name.rlike(pattern), lit(list(pair)))
            for pattern, pair in _CONSONANTS_AND_VOWELS.items()
        )
    )
    length = greatest(F.length(name) - F.length(suffix), lit(3)) + 2 * extra_width
    stem = transform(
        sequence(length - 1, lit(0)),
        lambda n: _random_character(get(alphabets, n % 2), n),
    )
    return concat(array_join(stem, ""), suffix)


def _format_surrogate() -> Column:
    """Format ``surrogate`` to match the separators or capitalization of the mention's ``value``."""
    kind = col("kind")
    value = col("value")
    surrogate = col("surrogate")

    def replace_digit(character: Column, position: Column) -> Column:
        digit_position = regexp_count(left(value, position + 1), lit("[A-Z0-9]"))
        digit = substr(surrogate, digit_position, lit(1))
        return when(character.rlike("[A-Z0-9]"), digit).otherwise(character)

    def restore_case(character: Column, position: Column) -> Column:
        return _match_case(substr(value, position + 1, lit(1)), character)

    extra_digits = substr(surrogate, F.length("entity") + 1)
    return (
        when(surrogate.isNull(), value)
        .when(
            kind.isin(_NUMERIC_KINDS),
            concat(_map_characters(value, replace_digit), extra_digits),
        )
        .when(kind == "secret", surrogate)
        .otherwise(_map_characters(surrogate, restore_case))
    )

"""Detect personal data (PII) in text using Spark's built-in regex functions.

A mention is a single regex match. Person names have one part per word; all other mentions have a single part. Each part
has a prefix to preserve (`lead`, e.g. a title, a country code or "password="), a `body` to redact, and a `value`: the
body with formatting, case and digit script normalized. Parts with the same value refer to the same entity.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.llm.scripts import DIGITS, FEMALE_TITLES, MALE_TITLES, SCRIPTS, TITLES

# Characters used only to format a number.
SEPARATOR_CHARS = " ().-"
NUMERIC_ENTITY_TYPES = ("iban", "card", "national_id", "phone")

# Caseless scripts do not separate words with spaces, so their letters count as word boundaries.
_WORD_CHARS = r"\p{Lu}\p{Ll}\p{Nd}"
# No mention starts with a plain lowercase word. Rejecting those early avoids trying every pattern on most words.
_START = rf"(?<![a-z{_WORD_CHARS}])(?!\p{{Ll}}*+[,.]?+\s(?!=))"
_END = rf"(?![{_WORD_CHARS}])"
_DIGIT = (
    "["
    + "".join(
        f"{DIGITS[zero_idx]}-{DIGITS[zero_idx + 9]}"
        for zero_idx in range(0, len(DIGITS), 10)
    )
    + "]"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_LABEL = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']?(?: ?= ?|: ?(?=\S{0,64}\d))["']?"""
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk-"
_TITLES = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}"
_NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]{1,40}+(?:-\p{Lu}[\p{L}\p{M}]{1,40}+)?"
# Initials and surname particles. They are preserved, but must not prevent the next word from matching.
_INFIX = (
    r"(?:(?:\p{Lu}\.){1,3} |(?:(?:van|von)(?: de[nr])?|de(?: la)?|del|da|di|bin) ){0,3}"
)
_GIVEN_NAME = (
    r"(?=\p{Lu})(?iu:"
    + "|".join(f"{s.female_names} {s.male_names}".replace(" ", "|") for s in SCRIPTS)
    + ")"
)


@dataclass(frozen=True)
class EntityType:
    """A PII type with regexes for a full mention and its preserved prefix (`lead`). Backtracking is bounded."""

    name: str
    pattern: str
    lead: str = ""


ENTITY_TYPES = (
    EntityType(
        "email",
        rf"[{_WORD_CHARS}][{_WORD_CHARS}._%+'-]{{0,63}}+@(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}[\p{{Lu}}\p{{Ll}}]{{2,24}}",
    ),
    EntityType(
        "secret",
        rf"""{_SECRET_LABEL}(?=\S{{0,5}}\p{{Alnum}})[^\s"']{{5,}}[^\s"'.,;)]"""
        rf"|(?:{_KEY_PREFIX})(?<![a-z]-(?![\w-]{{0,64}}\d))[\w-]{{16,}}+",
        f"{_SECRET_LABEL}|{_KEY_PREFIX}",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2}(?: ?(?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,5}(?: ?\d{1,3})?",
    ),
    EntityType(
        "card",
        r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})".replace(
            r"\d", _DIGIT
        ),
    ),
    EntityType("national_id", r"\d{3}-\d\d-\d{4}".replace(r"\d", _DIGIT)),
    EntityType("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityType(
        "ipv6",
        rf"\p{{XDigit}}{{4}}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
    ),
    EntityType(
        "phone",
        (
            r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
            r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
        ).replace(r"\d", _DIGIT),
        r"\+(?:[17]|\d{1,3}(?!\d)|\d\d)".replace(r"\d", _DIGIT),
    ),
    EntityType(
        "person",
        rf"(?=\p{{Lu}}\p{{L}}{{1,12}}+\.? {_INFIX}\p{{Lu}})"
        rf"(?:{_TITLES}{_INFIX}{_NAME}(?: {_INFIX}{_NAME}){{0,2}}|(?:{_GIVEN_NAME} ){{1,2}}{_INFIX}{_NAME})",
        _TITLES,
    ),
)

_ANY_ENTITY = "|".join(entity_type.pattern for entity_type in ENTITY_TYPES)
MENTION_PATTERN = f"{_START}(?:{_ANY_ENTITY}){_END}"


def pattern_with_known_names(mentions: Column) -> Column:
    """Extend `MENTION_PATTERN` to match single words of the person names in `mentions`, as in "Later, Smith said"."""
    person_mentions = F.filter(
        mentions, lambda mention: classify_mention(mention) == "person"
    )
    names = F.transform(
        person_mentions, lambda mention: F.regexp_replace(mention, f"^{_TITLES}", "")
    )
    words = F.regexp_extract_all(F.array_join(names, " "), F.lit(_NAME), 0)
    alternation = F.array_join(F.array_prepend(F.array_distinct(words), "(?!)"), "|")
    return F.concat(
        F.lit(rf"{_START}(?:{_ANY_ENTITY}|(?=\p{{Lu}})(?iu:"),
        alternation,
        F.lit(f")){_END}"),
    )


def classify_mention(mention: Column) -> Column:
    """Return the name of the mention's `EntityType`. A single word of a name is also classified as a person."""
    return F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{t.pattern})$"), t.name)
            for t in ENTITY_TYPES[:-1]
        ),
        F.lit("person"),
    )


def extract_prefix(mention: Column, entity_type: Column) -> Column:
    """Extract the mention's non-PII prefix, which is preserved."""
    prefixes = (
        F.when(entity_type == t.name, F.regexp_extract(mention, f"^(?:{t.lead})", 0))
        for t in ENTITY_TYPES
        if t.lead
    )
    return F.coalesce(*prefixes, F.lit(""))


def split_name(name: Column) -> Column:
    """Split a name into words, attaching initials and particles to the word that follows them."""
    return F.regexp_extract_all(name, F.lit(rf"{_INFIX}\S+"), 0)


def infer_gender_from_title(prefix: Column) -> Column:
    """Return "female" or "male" if the prefix contains a gendered title, otherwise null."""
    by_gender = {"female": FEMALE_TITLES, "male": MALE_TITLES}
    return F.coalesce(
        *(
            F.when(prefix.rlike(f"(?:{'|'.join(titles)})[. ]"), gender)
            for gender, titles in by_gender.items()
        )
    )


def normalize_entity_value(body: Column, entity_type: Column) -> Column:
    """Return the canonical value shared by all spellings of an entity. Only secrets are case-sensitive."""
    normalized_number = F.translate(
        body, DIGITS + SEPARATOR_CHARS, DIGITS[:10] * (len(DIGITS) // 10)
    )
    normalized = F.when(
        entity_type.isin(*NUMERIC_ENTITY_TYPES), normalized_number
    ).otherwise(body)
    return F.when(entity_type == "secret", body).otherwise(F.lower(normalized))

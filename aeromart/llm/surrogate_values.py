"""Column expressions that generate surrogate values with the same type and format as the originals."""

import hashlib
from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeromart.llm.personal_data import SEPARATOR_CHARS, NUMERIC_ENTITY_TYPES
from aeromart.llm.scripts import DIGITS, SCRIPTS, Script
from aeromart.operators.layout import literal_struct_array

# After this many collisions, the format's value space is considered exhausted and each retry lengthens the surrogate.
FORMAT_PRESERVING_ATTEMPTS = 40

_ATTEMPTS_WITH_COMMON_NAMES = 4
_ATTEMPTS_PER_SYLLABLE = 8
# Suffixes that mark a name as female when neither the name lists nor a title give its gender.
_FEMALE_ENDING = "(?:[aаяαάηή]|ου)$"
_HEX_ALPHABETS = [DIGITS[:10], "abcdef", "ABCDEF"]
_LETTERS = [
    letters for script in SCRIPTS for letters in (script.vowels, script.consonants)
]
_ALPHABETS = [DIGITS[:10], *_LETTERS, *(letters.upper() for letters in _LETTERS)]


def hmac_sha256(key: str, message: Column) -> Column:
    """Compute a hex-encoded HMAC (RFC 2104) using Spark's built-in SHA-256."""
    key_bytes = key.encode()
    padded_key = (
        key_bytes if len(key_bytes) <= 64 else hashlib.sha256(key_bytes).digest()
    ).ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


@dataclass(frozen=True)
class SurrogateCandidate:
    """A single `attempt` to generate an entity's surrogate. All random choices derive from the keyed `seed`."""

    value: Column
    kind: Column
    gender: Column
    attempt: Column
    seed: Column

    def surrogate(self) -> Column:
        """Generate a normalized surrogate value of the same entity type."""
        base_value = (
            F.when(self.kind.startswith("name"), self._name())
            .when(self.kind == "email", self._email())
            .when(self.kind == "ipv4", self._ipv4())
            .when(self.kind == "card", self._card())
            .when(self.kind == "iban", self._iban())
            .when(self.kind.isin("phone", "national_id"), self._subscriber_number())
            .otherwise(self._scrambled(self.value))
        )
        num_extra_digits = self.attempt - FORMAT_PRESERVING_ATTEMPTS + 1
        extra_digits = self._repeated(
            num_extra_digits, lambda i: self._letter(F.lit(DIGITS[:10]), -i - 1)
        )
        return F.when(self.kind.startswith("name"), base_value).otherwise(
            F.concat(extra_digits, base_value)
        )

    def _name(self) -> Column:
        """Pick a common given name or build a name from syllables and a suffix, preserving script and gender."""
        scripts = literal_struct_array(
            map(astuple, SCRIPTS), {field.name: "string" for field in fields(Script)}
        )
        script_indices = (
            F.when(self.value.rlike(rf"^\p{{Is{s.name}}}"), i)
            for i, s in enumerate(SCRIPTS)
        )
        script = scripts[F.coalesce(*script_indices, F.lit(len(SCRIPTS) - 1))]
        female_names, male_names = (
            F.split(script[name], " ") for name in ("female_names", "male_names")
        )
        is_listed_female = F.when(F.array_contains(female_names, self.value), True)
        is_listed_female = is_listed_female.when(
            F.array_contains(male_names, self.value), False
        )
        is_female = F.coalesce(
            is_listed_female, self.gender == "female", self.value.rlike(_FEMALE_ENDING)
        )
        is_given = is_listed_female.isNotNull() | (self.kind == "name_given")

        common_names = F.when(is_female, female_names).otherwise(male_names)
        vowels = script["vowels"]
        consonants = script["consonants"]
        syllables = self._repeated(
            2 + F.floor(self.attempt / _ATTEMPTS_PER_SYLLABLE),
            lambda i: F.concat(
                self._letter(vowels, 2 * i + 1), self._letter(consonants, 2 * i + 2)
            ),
        )
        suffix = F.split(script["endings"], " ")[
            F.when(is_given, 0).otherwise(2) + F.when(is_female, 0).otherwise(1)
        ]
        return F.when(
            is_given & (self.attempt < _ATTEMPTS_WITH_COMMON_NAMES),
            common_names[self._draw(F.size(common_names), F.lit(0))],
        ).otherwise(F.concat(self._letter(consonants, F.lit(0)), syllables, suffix))

    def _email(self) -> Column:
        tld = F.regexp_extract(self.value, r"\.[^.]*$", 0)
        return F.concat(
            self._scrambled(F.left(self.value, F.length(self.value) - F.length(tld))),
            tld,
        )

    def _ipv4(self) -> Column:
        def generate_octet(original: Column, position: Column) -> Column:
            min_value, num_choices = (
                F.lit(by_width)[F.length(original) - 1]
                for by_width in ([1, 10, 100], [9, 90, 155])
            )
            return (min_value + self._draw(num_choices, position)).cast("string")

        return F.array_join(
            F.transform(F.split(self.value, r"\."), generate_octet), "."
        )

    def _card(self) -> Column:
        """Generate a card number with the original first digit (the card network) and a valid Luhn check digit."""
        account = self._scrambled(F.substring(self.value, 2, F.length(self.value) - 2))
        digits = F.concat(F.left(self.value, F.lit(1)), account)
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        weighted = F.transform(
            reversed_digits,
            lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
        )
        return F.concat(
            digits,
            F.aggregate(
                weighted, F.lit(0), lambda acc, term: F.pmod(acc - term, F.lit(10))
            ),
        )

    def _iban(self) -> Column:
        """Generate an IBAN with the original country code and valid check digits (ISO 7064, modulo 97)."""
        country = F.left(self.value, F.lit(2))
        account = self._scrambled(F.substr(self.value, F.lit(5)))
        chars = F.split(F.concat(account, country, F.lit("00")), "")
        remainder = F.aggregate(
            chars,
            F.lit(0),
            lambda acc, char: F.concat(acc, F.conv(char, 36, 10)).cast("int") % 97,
        )
        return F.concat(country, F.lpad(98 - remainder, 2, "0"), account)

    def _subscriber_number(self) -> Column:
        """Generate a number whose first and fourth digits are 2-8, as allowed in real phone numbers and SSNs."""
        return self._repeated(
            F.length(self.value),
            lambda i: self._letter(
                F.when(i.isin(0, 3), DIGITS[2:9]).otherwise(DIGITS[:10]), i
            ),
        )

    def _scrambled(self, text: Column) -> Column:
        """Replace each digit, vowel and consonant with one of the same class, script and case. Hex values stay hex."""
        is_hexadecimal = self.value.rlike(r"^[\p{XDigit}:]{1,256}$")
        alphabets = F.when(is_hexadecimal, F.lit(_HEX_ALPHABETS)).otherwise(
            F.lit(_ALPHABETS)
        )

        def replace_char(char: Column, position: Column) -> Column:
            matched = F.get(
                F.filter(alphabets, lambda alphabet: F.contains(alphabet, char)), 0
            )
            script_consonants = F.coalesce(
                *(
                    F.when(char.rlike(rf"\p{{Is{s.name}}}"), s.consonants)
                    for s in SCRIPTS
                )
            )
            fallback = F.coalesce(
                script_consonants,
                F.when(char.rlike(r"[\p{L}\p{N}]"), SCRIPTS[-1].consonants),
            )
            alphabet = F.coalesce(
                matched,
                F.when(char == F.lower(char), fallback).otherwise(F.upper(fallback)),
                char,
            )
            return self._letter(alphabet, position)

        return F.array_join(F.transform(F.split(text, ""), replace_char), "")

    def _letter(self, alphabet: Column, position: Column) -> Column:
        return F.substring(alphabet, self._draw(F.length(alphabet), position) + 1, 1)

    def _draw(self, num_choices: Column, position: Column) -> Column:
        return F.pmod(F.xxhash64(self.seed, position), num_choices).cast("int")

    @staticmethod
    def _repeated(count: Column, element_fn) -> Column:
        return F.array_join(
            F.transform(
                F.array_repeat(F.lit(0), count.cast("int")), lambda _, i: element_fn(i)
            ),
            "",
        )


def match_format(body: Column, entity_type: Column, surrogate: Column) -> Column:
    """Format a surrogate with the separators, case and digit script of the `body` it replaces."""
    char_pattern = F.when(
        entity_type.isin(*NUMERIC_ENTITY_TYPES), f"[^{SEPARATOR_CHARS}]"
    ).otherwise("(?s).")
    aligned_chars = F.arrays_zip(
        F.split(body, char_pattern).alias("gap"),
        F.regexp_extract_all(body, char_pattern, 0).alias("old"),
        F.split(surrogate, "").alias("new"),
    )

    def format_char(entry: Column) -> Column:
        old, new = entry["old"], entry["new"]
        script_offset = F.floor((F.instr(F.lit(DIGITS), old) - 1) / 10).cast("int") * 10
        digit = F.when(
            script_offset > 0,
            F.substring(F.lit(DIGITS), script_offset + new.try_cast("int") + 1, 1),
        )
        return F.concat_ws(
            "",
            entry["gap"],
            F.coalesce(digit, F.when(old != F.lower(old), F.upper(new)), new),
        )

    formatted_name = F.when(body == F.upper(body), F.upper(surrogate)).otherwise(
        F.initcap(surrogate)
    )
    return (
        F.when(entity_type == "secret", surrogate)
        .when(entity_type.startswith("name"), formatted_name)
        .otherwise(F.array_join(F.transform(aligned_chars, format_char), ""))
    )

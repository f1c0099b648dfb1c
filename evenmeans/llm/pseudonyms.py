"""Format-preserving pseudonymization of PII in text, using only DataFrame functions.

Each value that passes validation is encoded as an array of mixed-radix digits, permuted by a keyed
Feistel network, and rendered in its original format. Pseudonyms are therefore valid values, equal
values get equal pseudonyms across documents, distinct values never collide, and anyone with the key
can restore the text.

The network is not a certified cipher such as FF1. A digest of the key, which is as sensitive as the
key itself, appears in the query plan, so plans and event logs need the same protection.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmeans.llm.columns import let, with_struct_fields

FEISTEL_ROUNDS = 10

# The first and last character of each alphabet: digits, and lowercase and uppercase Latin letters.
_ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ")
# Dates are permuted among the 17 x 4,297 days of the years 1900 to 2099.
_FIRST_DATE = "1900-01-01"
_DATE_RADICES = (17, 4297)
_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
# English month names.
_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation over arrays of mixed-radix digits, or its inverse."""

    secret: str
    inverse: bool = False

    def permute(self, tweak: Column | str, digits: Column, radices: Column) -> Column:
        """Encrypt or decrypt an array of digits. Each `tweak` selects a different permutation.

        The even and odd indices form the two Feistel halves. Each round adds a keyed hash of one
        half to the other, element-wise, so it can be inverted by subtracting the same hash.
        """
        rounds = range(FEISTEL_ROUNDS)
        sign = -1 if self.inverse else 1

        def apply_round(bases: Column, state: Column, round_index: Column) -> Column:
            def is_active(index: Column) -> Column:
                return (index + round_index) % 2 == 0

            def shift_digit(digest: Column, digit: Column, index: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, index), bases[index])
                shifted = F.pmod(digit + sign * shift, bases[index])
                return F.when(is_active(index), shifted).otherwise(digit)

            inactive_half = F.transform(
                state, lambda digit, index: F.when(~is_active(index), digit)
            )
            hash_inputs = (
                F.lit(self.secret),
                F.lit(tweak),
                round_index,
                bases,
                inactive_half,
            )
            return let(
                F.sha2(
                    F.concat_ws("|", *(part.cast("string") for part in hash_inputs)),
                    256,
                ),
                lambda digest: F.transform(
                    state, lambda digit, index: shift_digit(digest, digit, index)
                ),
            )

        return let(
            radices,
            lambda bases: F.aggregate(
                F.lit(list(reversed(rounds) if self.inverse else rounds)),
                digits.cast("array<bigint>"),
                lambda state, round_index: apply_round(bases, state, round_index),
            ),
        )


def _split_characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<bigint>")


def _numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0).cast("array<bigint>")


def _interleave(segments: Column, replacements: Column) -> Column:
    """Join alternating elements of `segments` and `replacements` into a single string."""
    pairs = F.zip_with(
        segments,
        replacements,
        lambda segment, replacement: F.concat_ws("", segment, replacement),
    )
    return F.array_join(pairs, "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving all other characters."""
    return _interleave(F.split(value, "[0-9]"), digits.cast("array<string>"))


def _permute_decimal(cipher: FeistelCipher, tweak: str, digits: Column) -> Column:
    return cipher.permute(tweak, digits, F.array_repeat(F.lit(10), F.size(digits)))


def _permute_characters(cipher: FeistelCipher, tweak: Column, value: Column) -> Column:
    """Substitute each character within its range in `_ALPHABETS`, preserving all others."""

    def get_base_code(character: Column) -> Column:
        range_starts = (
            F.when(character.between(first, last), first) for first, last in _ALPHABETS
        )
        return F.ascii(F.coalesce(*range_starts, character))

    def get_radix(code: Column) -> Column:
        sizes = (
            F.when(code == ord(low), ord(high) - ord(low) + 1)
            for low, high in _ALPHABETS
        )
        return F.coalesce(*sizes, F.lit(1))

    def decode_character(original: Column, code: Column) -> Column:
        return F.when(code < 256, F.char(code)).otherwise(original)

    def permute_value(base_codes: Column) -> Column:
        digits = F.zip_with(
            _split_characters(value),
            base_codes,
            lambda char, base_code: F.ascii(char) - base_code,
        )
        digits = cipher.permute(tweak, digits, F.transform(base_codes, get_radix))
        codes = F.zip_with(
            base_codes, digits, lambda base_code, digit: base_code + digit
        )
        return F.array_join(
            F.zip_with(_split_characters(value), codes, decode_character), ""
        )

    return let(F.transform(_split_characters(value), get_base_code), permute_value)


def _luhn_check_digit(payload: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(payload),
        lambda digit, index: F.when(
            index % 2 == 0, doubled[digit.cast("int")]
        ).otherwise(digit),
    )
    return F.pmod(
        -F.aggregate(terms, F.lit(0).cast("bigint"), lambda acc, x: acc + x), F.lit(10)
    )


def _pseudonymize_card(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a Luhn-valid card number, preserving the first digit (industry identifier)."""

    def build_pseudonym(digits: Column) -> Column:
        num_digits = F.size(digits)
        middle_digits = _permute_decimal(
            cipher, "card", F.slice(digits, 2, num_digits - 2)
        )
        new_digits = let(
            F.concat(F.slice(digits, 1, 1), middle_digits),
            lambda payload: F.array_append(payload, _luhn_check_digit(payload)),
        )
        is_valid = _luhn_check_digit(
            F.slice(digits, 1, num_digits - 1)
        ) == F.element_at(digits, -1)
        return F.when(is_valid, _replace_digits(value, new_digits))

    return let(_extract_digits(value), build_pseudonym)


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two ISO 13616 check digits as a string."""
    symbols = F.regexp_extract_all(
        F.concat(account, country, F.lit("00")), F.lit("[0-9A-Z]"), 0
    )
    remainder = F.aggregate(
        F.transform(symbols, lambda symbol: F.conv(symbol, 36, 10).cast("int")),
        F.lit(0),
        lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number) % 97,
    )
    return F.format_string("%02d", 98 - remainder)


def _pseudonymize_iban(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IBAN with valid check digits, preserving the country code."""
    country = F.substring(value, 1, 2)
    account = F.substr(value, F.lit(5))
    pseudonym = let(
        _permute_characters(cipher, country, F.replace(account, F.lit(" "))),
        lambda new_account: F.concat(
            country, _iban_check_digits(country, new_account), new_account
        ),
    )
    is_valid = _iban_check_digits(country, account) == F.substring(value, 3, 2)
    return F.when(
        is_valid, _interleave(F.split(value, "[0-9A-Z]"), _split_characters(pseudonym))
    )


def _pseudonymize_ssn(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an SSN with an area of 001-899 (except 666) and a nonzero group and serial."""

    def format_ssn(digits: Column) -> Column:
        area = digits[0] + F.when(digits[0] < 665, 1).otherwise(2)
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    def build_pseudonym(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        digits = F.array(
            area - F.when(area < 666, 1).otherwise(2), group - 1, serial - 1
        )
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        return F.when(
            is_valid,
            let(cipher.permute("ssn", digits, F.lit([898, 99, 9999])), format_ssn),
        )

    return let(_numbers(value), build_pseudonym)


def _pseudonymize_ipv4(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize an IPv4 address with octets up to 255, preserving each octet's digit count."""

    def lookup_by_width(octets: Column, choices: list[int]) -> Column:
        return F.transform(
            octets, lambda octet: F.lit(choices)[F.length(octet.cast("string")) - 1]
        )

    def build_pseudonym(octets: Column) -> Column:
        lower_bounds = lookup_by_width(octets, [0, 10, 100])
        digits = F.zip_with(octets, lower_bounds, lambda octet, low: octet - low)
        digits = cipher.permute("ipv4", digits, lookup_by_width(octets, [10, 90, 156]))
        new_octets = F.zip_with(
            digits, lower_bounds, lambda digit, low: (digit + low).cast("string")
        )
        return F.when(F.array_max(octets) <= 255, F.array_join(new_octets, "."))

    return let(_numbers(value), build_pseudonym)


def _pseudonymize_phone(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, preserving the zone digit after a plus sign.

    The leading 1 of a North American number is also preserved, so the number maps to the same
    digits with or without that prefix.
    """

    def build_pseudonym(digits: Column) -> Column:
        prefix_length = (value.startswith("+") | (F.size(digits) == 11)).cast("int")
        new_digits = _permute_decimal(
            cipher, "phone", F.slice(digits, prefix_length + 1, 15)
        )
        pseudonym = _replace_digits(
            value, F.concat(F.slice(digits, 1, prefix_length), new_digits)
        )
        return F.when(F.size(digits).between(8, 15), pseudonym)

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymize_email(cipher: FeistelCipher, value: Column) -> Column:
    """Pseudonymize the local part with a case-independent permutation, preserving the domain."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _permute_characters(cipher, F.lower(domain), local_part), F.lit("@"), domain
    )


def _make_date_pseudonymizer(
    date_format: str,
) -> Callable[[FeistelCipher, Column], Column]:
    """Build a pseudonymizer for valid calendar dates. The mapping is consistent across formats."""

    def pseudonymize_date(cipher: FeistelCipher, value: Column) -> Column:
        epoch = F.lit(_FIRST_DATE).cast("date")
        radix = _DATE_RADICES[1]

        def build_pseudonym(day_offset: Column) -> Column:
            digits = F.array(F.floor(day_offset / radix), day_offset % radix)
            digits = cipher.permute("date", digits, F.lit(list(_DATE_RADICES)))
            new_offset = let(
                digits, lambda pair: (pair[0] * radix + pair[1]).cast("int")
            )
            return F.when(
                day_offset.isNotNull(),
                F.date_format(F.date_add(epoch, new_offset), date_format),
            )

        parsed_date = F.try_to_timestamp(value, F.lit(date_format)).cast("date")
        return let(F.datediff(parsed_date, epoch), build_pseudonym)

    return pseudonymize_date


@dataclass(frozen=True)
class PiiFormat:
    """A PII type with its regex and its pseudonymizer, which returns null for invalid values.

    The pattern must match a pseudonym in the same way as it matches the original value.
    """

    kind: str
    pattern: str
    replace: Callable[[FeistelCipher, Column], Column]


def get_pii_formats(day_first: bool = False) -> list[PiiFormat]:
    """Return the built-in formats by precedence. `day_first` parses 03/04/2020 as dd/MM/yyyy."""
    domain = r"(?:[A-Za-z0-9-]{1,63}\.){1,16}[A-Za-z]{2,24}"
    octet = "(?:0|[1-9][0-9]{0,2})"
    # Prevent a variable-length number from consuming the leading digits of the next value.
    number_boundary = rf"(?![./-][0-9]| {_MONTH_PATTERN} {_YEAR_PATTERN})"
    slash_format = "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
    return [
        PiiFormat("email", rf"[\w.%+\p{{L}}-]{{1,64}}+@{domain}", _pseudonymize_email),
        PiiFormat("iban", "[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}", _pseudonymize_iban),
        PiiFormat(
            "iban",
            "[A-Z]{2}[0-9]{2}(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?",
            _pseudonymize_iban,
        ),
        PiiFormat(
            "ipv4",
            rf"(?<![0-9]\.){octet}(?:\.{octet}){{3}}(?!\.[0-9])",
            _pseudonymize_ipv4,
        ),
        PiiFormat(
            "date",
            rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?!-[0-9])",
            _make_date_pseudonymizer("yyyy-MM-dd"),
        ),
        PiiFormat(
            "date",
            rf"[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR_PATTERN}",
            _make_date_pseudonymizer("dd.MM.yyyy"),
        ),
        PiiFormat(
            "date",
            rf"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}",
            _make_date_pseudonymizer(slash_format),
        ),
        PiiFormat(
            "date",
            rf"{_MONTH_PATTERN} [1-9][0-9]?, {_YEAR_PATTERN}",
            _make_date_pseudonymizer("MMMM d, yyyy"),
        ),
        PiiFormat(
            "date",
            rf"[1-9][0-9]? {_MONTH_PATTERN} {_YEAR_PATTERN}",
            _make_date_pseudonymizer("d MMMM yyyy"),
        ),
        PiiFormat("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-[0-9])", _pseudonymize_ssn),
        PiiFormat(
            "phone",
            r"(?:\+1[ .-]?|1-)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
            _pseudonymize_phone,
        ),
        PiiFormat(
            "phone",
            rf"\+[1-9](?:[ -]?\(?[0-9]\)?){{7,14}}(?<!\)){number_boundary}",
            _pseudonymize_phone,
        ),
        PiiFormat("card", r"(?<![0-9]\.)[0-9]{13,19}", _pseudonymize_card),
        PiiFormat(
            "card",
            "[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
            _pseudonymize_card,
        ),
    ]


def _replace_pii(
    text: Column, cipher: FeistelCipher, known: Sequence[PiiFormat]
) -> Column:
    """Return a struct of the text with PII replaced and the type of each replacement, in order."""
    alternatives = "|".join(f"(?:{pii_format.pattern})" for pii_format in known)
    # Matches must not adjoin ASCII letters or digits, except that a time may follow a date.
    pattern = rf"(?<![0-9A-Za-z])(?:{alternatives})(?![0-9A-SU-Za-z]|T(?![0-9]))"

    def pseudonymize_match(value: Column) -> Column:
        result = F.lit(None)
        for pii_format in reversed(known):
            pseudonym = pii_format.replace(cipher, value).alias("pseudonym")
            fields = F.struct(
                value.alias("value"), F.lit(pii_format.kind).alias("kind"), pseudonym
            )
            result = F.when(
                value.rlike(f"^(?:{pii_format.pattern})$"), fields
            ).otherwise(result)
        return result

    def apply_replacements(matches: Column) -> Column:
        valid_matches = F.filter(matches, lambda item: item["pseudonym"].isNotNull())
        replacements = F.transform(
            matches, lambda item: F.coalesce(item["pseudonym"], item["value"])
        )
        new_text = F.when(
            F.size(matches) > 0, _interleave(F.split(text, pattern), replacements)
        )
        return F.struct(
            new_text.otherwise(text).alias("text"), valid_matches["kind"].alias("kinds")
        )

    # Every match contains a digit or an @, and this prefilter is far cheaper than the full regex.
    candidates = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    )
    return let(
        F.transform(F.coalesce(candidates, F.array()), pseudonymize_match),
        apply_replacements,
    )


def _apply_cipher(
    docs: DataFrame,
    key: str,
    inverse: bool,
    known: Sequence[PiiFormat] | None,
    text: str,
) -> DataFrame:
    known = get_pii_formats() if known is None else known
    if not key or not known:
        raise ValueError("pseudonyms need a key and at least one format")
    cipher = FeistelCipher(hashlib.sha256(key.encode()).hexdigest(), inverse)
    record = let(
        _replace_pii(F.col(text), cipher, known),
        lambda result: F.struct(
            result["text"].alias(text), result["kinds"].alias("pii_kinds")
        ),
    )
    return with_struct_fields(docs, record)


def pseudonymize(
    docs: DataFrame,
    key: str,
    known: Sequence[PiiFormat] | None = None,
    text: str = "text",
) -> DataFrame:
    """Pseudonymize PII in the `text` column and add `pii_kinds`, the type of each replaced value.

    The default formats cover email addresses, IBANs, IPv4 addresses, dates, US Social Security
    numbers, phone numbers and payment cards; see `get_pii_formats`. Matches that fail validation
    and all other text are left unchanged. Null and empty texts pass through with empty `pii_kinds`.
    Matching is linear in the text length, and rows are processed independently without a shuffle.
    """
    return _apply_cipher(docs, key, False, known, text)


def restore(
    docs: DataFrame,
    key: str,
    known: Sequence[PiiFormat] | None = None,
    text: str = "text",
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and formats."""
    return _apply_cipher(docs, key, True, known, text)

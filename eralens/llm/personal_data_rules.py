"""PII detection patterns and the word lists used by the labeling functions.

The patterns run in linear time and constant stack space: quantifiers are possessive, and matching
is not retried from the middle of a character run that has already failed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    substring,
    transform,
    when,
)

from eralens.llm.expressions import total


@dataclass(frozen=True)
class PersonalDataKind:
    """A PII type. For ``certain`` types, a well-formed match needs no further evidence."""

    name: str
    pattern: str
    # Cheap prefilter pattern contained in every match; texts without it are skipped.
    hint: str
    # Cues often precede a match; gazetteer words often appear inside it.
    cues: str
    gazetteer: str = ""
    is_well_formed: Callable[[Column], Column] | None = None
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (index % 2 + 1)
        return when(term > 9, term - 9).otherwise(term)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    passes_luhn = total(transform(reversed_digits, luhn_term)) % 10 == 0
    return length(_extract_digits(value)).between(13, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_local_phone_number(value: Column) -> Column:
    """Validate a local number. Valid digits without parentheses give null: most serials pass too."""
    return when(~_extract_digits(value).rlike("^[2-9]..[2-9]"), False).when(
        value.startswith("("), True
    )


def _is_iban(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    return (
        aggregate(regexp_extract_all(rotated, lit(r"\S"), 0), lit(0), update_remainder)
        == 1
    )


# Common given names and surnames in English, French, German and Spanish.
_FIRST_NAMES = """
    alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emma
    hans isabel james jane javier jean jennifer john jose juan julia klaus laura linda louis lucia
    maria marie mary michael michel nathalie patricia paul peter pierre robert sabine sarah sophie
    stefan susan thomas ursula william
    bernard brown davis dubois dupont fernandez fischer garcia gonzalez johnson jones lopez martin
    martinez meyer miller moreau müller rodriguez sanchez schmidt schneider smith taylor weber
    williams wilson
"""

# Words that address or introduce a person.
_SALUTATIONS = (
    "ask call contact dear dr frau hello herr madame meet monsieur mr mrs ms prof señor"
)

_DIGIT_PATTERN = "[0-9]"

KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact correo courriel email mail write",
        gazetteer="gmail gmx hotmail icloud outlook proton yahoo",
        is_well_formed=lambda value: lit(True),
        certain=True,
    ),
    PersonalDataKind(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        hint=_DIGIT_PATTERN,
        cues="address client host ip login",
        is_well_formed=_is_ip_address,
        certain=True,
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        hint=_DIGIT_PATTERN,
        cues="card carte credit debit kreditkarte mastercard tarjeta visa",
        is_well_formed=_is_card_number,
        certain=True,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=_DIGIT_PATTERN,
        cues="call fax mobile phone tel telefon teléfono téléphone",
        is_well_formed=_is_phone_number,
        certain=True,
    ),
    PersonalDataKind(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}(?<![0-9]{4})[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        hint=_DIGIT_PATTERN,
        cues="call fax mobile phone tel telefon teléfono téléphone",
        is_well_formed=_is_local_phone_number,
    ),
    PersonalDataKind(
        "social_security",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint=_DIGIT_PATTERN,
        cues="security social ssn taxpayer",
        is_well_formed=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
    ),
    PersonalDataKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        hint=_DIGIT_PATTERN,
        cues="account bank compte cuenta iban konto",
        is_well_formed=_is_iban,
    ),
    PersonalDataKind(
        "birth_date",
        r"[0-9](?<![0-9].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        hint=_DIGIT_PATTERN,
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    PersonalDataKind(
        "address",
        r"[0-9](?<![0-9.,].)[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        hint=_DIGIT_PATTERN,
        cues="address deliver lives living resides ship",
        gazetteer="avenue boulevard court drive lane road square street",
    ),
    PersonalDataKind(
        "name",
        r"\p{Lu}(?<![\p{L}\p{N}].)\p{Ll}++(?= \p{Lu}\p{Ll})"
        rf"(?<!\b(?iu:{'|'.join(_SALUTATIONS.split())}))(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        hint=" ",
        cues=f"{_SALUTATIONS} name named patient regards signed sincerely",
        gazetteer=_FIRST_NAMES,
    ),
)

# Words in a span that indicate an organization or a work rather than a person.
IMPERSONAL_WORDS = """
    airport bank company corporation foundation gmbh hospital inc institute license ltd museum
    noreply postmaster university
"""

# Words before a span that indicate a non-PII number or title.
COUNTER_CUES = "build chapter invoice isbn order release section serial sku version"

# Placeholder values commonly used in documentation.
PLACEHOLDER_PATTERN = (
    r"^\D*([0-9])(?:\D*+\1)++$|123\D?45\D?6\D?789|^(?:John|Jane) Doe$|^Lorem Ipsum"
)

"""PII types, their candidate patterns, and the labeling functions that vote on candidates.

A vote is 1 for PII, -1 for not PII and 0 to abstain. The regexes use possessive quantifiers and
match only from the start of a run of their characters, so that Java evaluates them in linear time
and without recursion, regardless of text length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremart.llm.expressions import let

# Maps a candidate's text to true (PII), false (not PII) or null (abstain).
type Opinion = Callable[[Column], Column]

# Gazetteers: common given names and surnames, words that rule out a person's name, street types,
# email providers, countries that use IBANs, and payment card issuer prefixes.
_GIVEN_NAMES = """
    Ahmed Alice Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elizabeth
    Emily Emma Fatima François Hans Isabel Jacques James Javier Jean Jennifer Jessica John José
    Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía Luis Manuel Maria María Marie Mary
    Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Philippe Pierre Priya Richard
    Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
"""
_SURNAMES = """
    Anderson Becker Bernard Brown Chen Davis Dubois Durand Fernández Fischer Garcia García González
    Johnson Jones Khan Kumar López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Pérez
    Rodríguez Sánchez Schmidt Schneider Singh Smith Taylor Wagner Wang Weber Williams Wilson Zhang
"""
_NON_NAME_WORDS = """
    Airport Avenue Bank Center Church City College Commons Company County Foundation Hospital Hotel
    Institute Island License Museum Park Public River Road School Square States Street University
"""
_STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Terrace Way"
)
_MAIL_HOSTS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo yandex"
)
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE"
_CARD_ISSUERS = "^(?:2[2-7]|3[04-8]|4|5[1-5]|6[0245])"

# Context words suggesting that the following number or name does not identify a person.
_NEGATIVE_CUES = (
    "build chapter invoice isbn model order release section serial sku ticket version"
)


def _any_word_regex(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _abstain(_: Column) -> Column:
    return F.lit(None).cast("boolean")


def _regex_labeler(regex: str) -> Opinion:
    return lambda text: text.rlike(regex)


def _positive_labeler(regex: str) -> Opinion:
    return lambda text: F.when(text.rlike(regex), True)


def _negative_labeler(regex: str) -> Opinion:
    return lambda text: F.when(text.rlike(regex), False)


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _is_phone_number(text: Column) -> Column:
    return F.length(_extract_digits(text)).between(10, 15)


def _is_card_number(text: Column) -> Column:
    """Check that the text has 14 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
        checksum = F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
        return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(text), is_valid)


def _is_iban(text: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    After moving the first four characters to the end and mapping letters to 10-35, the remainder
    must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(text, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_listed_name(text: Column) -> Column:
    is_listed = text.rlike(
        f"{_any_word_regex(_GIVEN_NAMES)} | {_any_word_regex(_SURNAMES)}$"
    )
    return F.when(text.rlike(_any_word_regex(_NON_NAME_WORDS)), False).when(
        is_listed, True
    )


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one PII type.

    Attributes:
        regex: High-recall pattern that extracts candidates.
        needs: Character class present in every candidate; texts without it are skipped.
        cues: Context words that indicate PII when they appear shortly before a candidate.
        form: Labeler that validates the format with a stricter pattern or a checksum.
        gazetteer: Labeler that checks a list of known names or prefixes.
        is_base: Whether a well-formed candidate is always PII, regardless of the other votes.
    """

    name: str
    regex: str
    needs: str
    cues: str
    form: Opinion = _abstain
    gazetteer: Opinion = _abstain
    is_base: bool = False


_MAILBOX = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+"
_TITLES = (
    "Contact Dear Doctor Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Prof Señor Señora"
)
_MAIL_CUES = "contact correo courriel email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

PII_TYPES = (
    PiiType(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues=_MAIL_CUES,
        form=_regex_labeler("@"),
        gazetteer=_positive_labeler(f"(?i)@{_any_word_regex(_MAIL_HOSTS)}"),
        is_base=True,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="[0-9]",
        cues="address client host ip login server",
        form=_regex_labeler(rf"^(?>{_OCTET})(?>\.{_OCTET}){{3}}$"),
        is_base=True,
    ),
    PiiType(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        cues="amex card carte karte mastercard tarjeta visa",
        form=_is_card_number,
        gazetteer=lambda text: _extract_digits(text).rlike(
            f"(?=.{{13,19}}$){_CARD_ISSUERS}"
        ),
        is_base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        cues=_PHONE_CUES,
        form=_is_phone_number,
        is_base=True,
    ),
    PiiType(
        "local_phone",
        r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])?[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        needs="[0-9]",
        cues=_PHONE_CUES,
        form=_positive_labeler(
            r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-"
        ),
    ),
    PiiType(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="[0-9]",
        cues="security ssn taxpayer",
        form=_regex_labeler("^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    PiiType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="[0-9]",
        cues="account compte cuenta iban konto",
        form=_is_iban,
        gazetteer=_regex_labeler(f"^{_any_word_regex(_IBAN_COUNTRIES)}"),
    ),
    PiiType(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        needs="[0-9]",
        cues="birth birthday born dob geboren nacida nacido né née",
        form=_negative_labeler("^(?!.*(?:19|20)[0-9]{2})"),
    ),
    PiiType(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+(?!\p{{L}})",
        needs="[0-9]",
        cues="address adresse deliver dirección lives resides ship",
        gazetteer=_positive_labeler(f"{_any_word_regex(_STREET_TYPES)}$"),
    ),
    PiiType(
        "masked_email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs=r"[\[(]",
        cues=_MAIL_CUES,
        form=_regex_labeler(r"\W[A-Za-z]{2,12}$"),
        gazetteer=_positive_labeler(f"(?i){_any_word_regex(_MAIL_HOSTS)}"),
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_word_regex(_TITLES)}){_CAPITALISED}(?: \p{{Lu}}\.)?"
        rf"(?: {_CAPITALISED}){{1,2}}+(?!\p{{L}})",
        needs=r"\p{Lu}",
        cues=f"{_TITLES} author name named patient signed",
        form=_negative_labeler(r"(?<!\p{L})(\p{L}++) \1(?!\p{L})"),
        gazetteer=_is_listed_name,
    ),
)
PII_TYPE_NAMES = tuple(pii_type.name for pii_type in PII_TYPES)
BASE_PII_TYPES = tuple(pii_type.name for pii_type in PII_TYPES if pii_type.is_base)


def _is_preceded_by(words: str) -> Column:
    """Check whether any of `words` precedes the candidate with at most two words in between."""
    return F.col("before").rlike(
        rf"(?iu){_any_word_regex(words)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*$"
    )


# Each labeler maps a PII type to a nullable boolean over the `matched` and `before` columns.
LABELERS: dict[str, Callable[[PiiType], Column]] = {
    "form": lambda pii_type: pii_type.form(F.col("matched")),
    "gazetteer": lambda pii_type: pii_type.gazetteer(F.col("matched")),
    "cue": lambda pii_type: F.when(_is_preceded_by(pii_type.cues), True),
    "counter_cue": lambda _: F.when(_is_preceded_by(_NEGATIVE_CUES), False),
}


def build_vote_columns() -> dict[str, Column]:
    """Build one vote column per labeler, covering all PII types."""

    def build_vote(labeler: Callable[[PiiType], Column]) -> Column:
        label = F.coalesce(
            *(F.when(F.col("kind") == t.name, labeler(t)) for t in PII_TYPES)
        )
        return F.coalesce(2 * label.cast("int") - 1, F.lit(0))

    return {name: build_vote(labeler) for name, labeler in LABELERS.items()}

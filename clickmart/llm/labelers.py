"""PII candidate extraction and the labeling functions that vote on each candidate.

A candidate is a struct of `kind`, `start`, `end`, its `value`, and the text just `before` and
`after`. A vote is 1 (PII), -1 (not PII) or 0 (abstain).
"""

from collections.abc import Callable
from dataclasses import dataclass

import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    create_map,
    length,
    lit,
    lower,
    regexp_extract_all,
    rlike,
    split,
    when,
)

from clickmart.llm.patterns import RuleMatch, Rule, drop_nested_matches, scan_text

CONTEXT_CHARACTERS = 40


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_card(match: "regex.Match") -> bool:
    digits = _extract_digits(match[0])
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip(match: "regex.Match") -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _has_digits(min_digits: int, max_digits: int) -> Callable[["regex.Match"], bool]:
    return lambda match: min_digits <= len(_extract_digits(match[0])) <= max_digits


_MAILBOX = "[A-Za-z0-9._%+-]"
_DOMAIN = r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
_NUMBER = r"[0-9](?:[\x20-]?[0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}+"
_SALUTATIONS = "Dear|Hello|Hi|Mrs?|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señora?"

# The leading assertions avoid retrying a pattern at every character of a long non-matching run.
BASE_RULES = (
    Rule("email", rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++{_DOMAIN}", _DOMAIN),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"(?:\.[0-9]+){3}", _is_ip),
    Rule("card", f"{_NUMBER}++", f"{_NUMBER}{{11}}", _is_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", accepts=_has_digits(9, 15)),
)
LOOSE_RULES = (
    Rule(
        "local_phone",
        r"(?:\([0-9]{3}\)\x20?|\b[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\b",
    ),
    Rule("national_id", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    Rule("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[0-9]{1,3})?\b"),
    Rule("account", r"\b(?:[0-9]{8,19}|[0-9]{4}(?:[\x20-][0-9]{4}){2,3})\b"),
    Rule(
        "birth_date", r"\b(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b"
    ),
    Rule(
        "masked_email",
        rf"\b{_MAILBOX}{{1,64}}\x20?[\[(]at[\])]\x20?"
        r"[\w-]+(?:(?:\x20?[\[(]dot[\])]\x20?|\.)[\w-]+)+",
        r"[\[(]at[\])]",
    ),
    Rule("address", rf"\b[0-9]{{1,5}}(?:\x20{_CAPITALISED}){{2,3}}"),
    Rule(
        "name",
        rf"\b(?!(?:{_SALUTATIONS})\b){_CAPITALISED}(?:\x20{_CAPITALISED}){{1,2}}\b",
        rf"{_CAPITALISED}\x20{_CAPITALISED}",
        lambda match: len(set(match[0].split())) == len(match[0].split()),
    ),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# Gazetteers: common names, and keywords for email addresses, streets and organisations.
GIVEN_NAMES = """ahmed alice ana anna barbara camille carlos carmen charles daniel david elena
    elizabeth emily emma fatima hans isabel james jane javier jean jennifer jessica john jose josé
    joseph juan julia karen klaus laura linda louis lucas luis manuel maria marie mark mary maría
    michael mohammed nicolas olivia pablo patricia paul peter petra pierre priya richard robert
    sabine sarah sofia sophie stefan susan thomas wei william wolfgang"""
SURNAMES = """ali anderson becker bernard brown chen davis dubois durand fernández fischer garcia
    garcía gonzález johnson jones khan kim kumar lee lopez lópez martin martinez martínez meyer
    miller moreau müller nguyen patel petit rodriguez rodríguez schmidt schneider singh smith
    sánchez taylor wagner wang weber williams wilson zhang"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
STREET_TYPES = (
    "ave avenue boulevard court drive lane place rd road square st street way"
)
ROLE_MAILBOXES = (
    "abuse admin contact help info noreply office postmaster press sales support"
)
ORGANISATIONS = """bank city college company corporation foundation group inc institute license ltd
    museum public republic school states university"""

# Context keywords that indicate a given kind of PII, or a non-PII value.
_PHONE_CUES = "call cell fax mobile phone tel telefon teléfono téléphone"
_MAIL_CUES = "contact correo courriel email mail reach write"
_BANK_CUES = "account card carte compte cuenta iban karte konto mastercard tarjeta visa"
CUES = {
    **dict.fromkeys(("phone", "local_phone"), _PHONE_CUES),
    **dict.fromkeys(("email", "masked_email"), _MAIL_CUES),
    **dict.fromkeys(("card", "account", "iban"), _BANK_CUES),
    "ip": "client ip login visitor",
    "national_id": "security ssn taxpayer",
    "birth_date": "birth birthday born dob geboren nacimiento naissance",
    "address": "address adresse deliver home live lives ship",
    "name": "dear dr frau hello herr madame monsieur mr mrs ms name patient regards señor señora",
}
POSSESSIVES = "her his mein meine mon my your"
TECHNICAL_WORDS = (
    "barcode build dns invoice isbn netmask order release serial sku tracking version"
)

STRICT_FORMATS = {
    "local_phone": r"^\(?[2-9][0-9]{2}\D+[2-9]",
    "national_id": "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    "iban": "^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
    "masked_email": r"\W(com|de|edu|es|fr|net|org|uk)$",
}
DUMMY_VALUE = (
    r"^\D*([0-9])(?:\D*\1){6,}\D*$|^1\D?2\D?3\D?4\D?5\D?6|^(?:0|10|127|255|192\.168)\."
)


def find_candidates() -> Column:
    """Extract PII candidates from `text`: all base matches, plus loose matches outside them."""

    def build_candidates(text: str, matches: list[RuleMatch]) -> list[tuple]:
        return [
            (
                *(match.kind, match.start, match.end, text[match.start : match.end]),
                text[max(match.start - CONTEXT_CHARACTERS, 0) : match.start],
                text[match.end : match.end + CONTEXT_CHARACTERS],
            )
            for match in drop_nested_matches(BASE_KINDS, matches)
        ]

    fields = "kind: string, start: long, end: long, value: string, before: string, after: string"
    return scan_text(
        (*BASE_RULES, *LOOSE_RULES), build_candidates, f"array<struct<{fields}>>", []
    )


def split_words(text: Column) -> Column:
    """Split text into lowercase alphabetic tokens."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _mentions(text: Column, gazetteer: Column | str) -> Column:
    return arrays_overlap(split_words(text), split(lit(gazetteer), r"\s+"))


def _lookup_by_kind(span: Column, **by_kind: str) -> Column:
    """Look up the value for the candidate's kind, returning null if there is none."""
    return create_map(*(lit(part) for entry in by_kind.items() for part in entry))[
        span.kind
    ]


def _is_well_formed(span: Column) -> Column:
    return span.kind.isin(*BASE_KINDS) | rlike(
        span.value, _lookup_by_kind(span, **STRICT_FORMATS)
    )


def _is_dummy_value(span: Column) -> Column:
    return (length(span.value) <= CONTEXT_CHARACTERS) & span.value.rlike(DUMMY_VALUE)


def _has_known_word(span: Column) -> Column:
    gazetteer = _lookup_by_kind(
        span, name=GIVEN_NAMES, email=MAIL_PROVIDERS, address=STREET_TYPES
    )
    return _mentions(span.value, gazetteer)


def _has_known_surname(span: Column) -> Column:
    return span.kind.isin("name", "email", "masked_email") & _mentions(
        span.value, SURNAMES
    )


def _lacks_known_word(span: Column) -> Column:
    return span.kind.isin("name", "address") & ~_has_known_word(span)


def _has_impersonal_word(span: Column) -> Column:
    return _mentions(
        span.value, _lookup_by_kind(span, name=ORGANISATIONS, email=ROLE_MAILBOXES)
    )


def _has_context_cue(span: Column) -> Column:
    return _mentions(span.before, _lookup_by_kind(span, **CUES))


def _is_number_without_cue(span: Column) -> Column:
    return span.kind.isin("account", "birth_date") & ~_has_context_cue(span)


def _has_possessive_context(span: Column) -> Column:
    return (span.kind != "name") & _mentions(span.before, POSSESSIVES)


def _has_technical_context(span: Column) -> Column:
    return _mentions(span.before, TECHNICAL_WORDS)


@dataclass(frozen=True)
class Labeler:
    """A labeling function that emits `vote` where `applies` holds, with prior accuracy `belief`."""

    name: str
    applies: Callable[[Column], Column]
    vote: int
    belief: float


LABELERS = (
    Labeler("regex: well formed", _is_well_formed, 1, 0.85),
    Labeler("regex: dummy value", _is_dummy_value, -1, 0.9),
    Labeler("gazetteer: known word", _has_known_word, 1, 0.8),
    Labeler("gazetteer: known surname", _has_known_surname, 1, 0.8),
    Labeler("gazetteer: unknown words", _lacks_known_word, -1, 0.85),
    Labeler("gazetteer: impersonal word", _has_impersonal_word, -1, 0.9),
    Labeler("context: cue", _has_context_cue, 1, 0.92),
    Labeler("context: bare number", _is_number_without_cue, -1, 0.8),
    Labeler("context: possessive", _has_possessive_context, 1, 0.7),
    Labeler("context: technical", _has_technical_context, -1, 0.88),
)


def apply_labelers(span: Column) -> Column:
    """Return an array of votes on a candidate, one per labeler in `LABELERS`."""
    return array(
        *(
            when(labeler.applies(span), labeler.vote).otherwise(0)
            for labeler in LABELERS
        )
    )

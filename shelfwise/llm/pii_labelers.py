"""PII entity types, the regexes that extract candidate spans, and the labeling functions that vote on them.

Everything here is a built-in column expression. A candidate is a struct with ``start``, ``end``, ``kind`` (its index
in :data:`ENTITY_TYPES`), ``value``, and the context immediately ``before`` and ``after`` it. A labeling function
returns 1 (PII), -1 (not PII) or 0 (abstain).
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.llm.expressions import let, prefix_scan

_CONTEXT_CHARS = 40

# Gazetteers: common given names, street types, mail providers and words that indicate a location or organisation.
_GIVEN_NAMES = (
    "Ahmed Alice Amelia Ana Andrea Anna Antonio Barbara Camille Carlos Carmen Charles Charlotte Claire Daniel David "
    "Elena Elizabeth Emily Emma Fatima Francisco François George Hannah Hans Isabel James Jane Javier Jean Jennifer "
    "Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Luis Manuel Maria María Marie "
    "Mary Michael Miguel Mohammed Monika Nicolas Oliver Olivia Pablo Patricia Paul Peter Pierre Priya Richard Robert "
    "Sabine Sarah Sofia Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"
)
_STREET_TYPES = "Avenue Ave Boulevard Blvd Close Court Drive Lane Place Road Rd Square Street St Terrace Way"
_MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo"
)
_NON_PERSON_WORDS = "Airport Bank Church City College Company Foundation Hospital Inc Institute License Museum University"

# Words that precede a non-personal number or code, and units that follow one.
_NON_PII_CUES = "build checksum commit digest hash invoice isbn md5 order release revision serial sha sku version"
_UNITS = "bytes dollars euros kg km metres miles ms rows seconds"

_CARD_CUES = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_MAIL_CUES = "contact correo courriel e-mail email kontakt mail mailto write"
_PHONE_CUES = "appelez call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone"


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one entity type. Matches of a ``base`` type are PII if and only if they are ``valid``.

    ``needs`` is a prefilter regex: ``pattern`` only runs on texts that match it. ``listed`` is a gazetteer regex, and
    ``cues`` are context words that typically precede a value. ``valid`` returns null when the format is inconclusive.
    """

    name: str
    pattern: str
    cues: str
    valid: Callable[[Column], Column] | None = None
    listed: str | None = None
    needs: str = "[0-9]"
    base: bool = False


def _build_keyword_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""
    reversed_digits = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda d, i: F.when((i % 2 == 1) & (d < 9), 2 * d % 9).otherwise(d),
    )
    passes_luhn = (
        F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0
    )
    return F.when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def _is_valid_iban(value: Column) -> Column:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number must be 1 mod 97."""
    rearranged = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    numbers = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _make_regex_rule(pattern: str) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(pattern), True)


_NAME_CUES = "contact dear doctor dr frau herr madame miss mme monsieur mr mrs ms name professor señor señora signed"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_ISSUED_CARD_PATTERN = r"(?:(?:4\d{3}|5[1-5]\d\d|6011|65\d\d)(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})"

# The possessive quantifiers and lookbehinds do not change what the base patterns match. They keep matching time
# linear and prevent stack overflows on very long runs of letters or digits.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        valid=lambda value: F.lit(True),
        listed=f"(?i)@{_build_keyword_pattern(_MAIL_PROVIDERS)}",
        needs="@",
        base=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "addr address client host ip login",
        _is_valid_ip,
        base=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _CARD_CUES,
        valid=_is_valid_card,
        listed=r"^(?:4|5[1-5]|3[47]|6011|65)(?:[ -]?[0-9]){11}",
        base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
        listed=r"^\+(?:1|33|34|39|41|44|49|52|61|81|86|91)",
        base=True,
    ),
    EntityType(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[A-Za-z]{{2,63}}+){{1,4}}+",
        _MAIL_CUES,
        valid=_make_regex_rule(r"[\[(]at[\])]|(?:com|edu|net|org)$"),
        listed=f"(?i){_AT}{_build_keyword_pattern(_MAIL_PROVIDERS)}",
        needs=r"dot[\]) ]",
    ),
    # The base card pattern also consumes an adjacent expiry date or other number, so its match fails validation.
    EntityType(
        "adjoined_card",
        rf"(?=[3-6])(?:(?<=\d[ -]){_ISSUED_CARD_PATTERN}(?!\d)|(?<!\d){_ISSUED_CARD_PATTERN}(?=[ -]\d))",
        _CARD_CUES,
        valid=_is_valid_card,
    ),
    EntityType(
        "local_phone",
        r"(?<![\w+])(?:(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ ./-]?\d){7,10})(?!\w)",
        _PHONE_CUES,
        valid=_make_regex_rule(r"^\([2-9]\d\d\) ?[2-9]\d\d-"),
    ),
    EntityType(
        "id_number",
        r"(?<![\w-])(?:\d{3}-\d{2}-\d{4}|[A-Z]{0,2}\d{7,19}[A-Z]?)(?![\w-])",
        "account ausweis card dni insurance konto licence passeport passport security ssn taxpayer",
        valid=lambda value: F.when(
            value.contains("-"), ~value.rlike("^(?:000|666|9)|-00-|-0000")
        ),
    ),
    EntityType(
        "iban",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "account bank compte cuenta iban konto transfer",
        valid=_is_valid_iban,
        listed="^(?:AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
    ),
    EntityType(
        "birth_date",
        r"(?<![\w./-])(?:\d\d?[./-]\d\d?[./-](?:19|20)\d\d|(?:19|20)\d\d-\d\d-\d\d)(?!\w)",
        "birth birthday born dob geboren geburtsdatum nacida nacido naissance né née",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        "apikey auth bearer credential key passwd password secret token",
        valid=_make_regex_rule(r"^(?:AKIA[A-Z0-9]{16}|gh[opsu]_\w{36})$"),
        listed=r"^(?:AKIA|AIza|gh[opsu]_|sk[-_]|xox[abp]-)",
    ),
    EntityType(
        "address",
        rf"(?<![\w.-])\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}+",
        "address deliver lives living resides ship",
        listed=f"{_build_keyword_pattern(_STREET_TYPES)}$",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?={_CAPITALISED_WORD_PATTERN} \p{{Lu}})(?!(?iu){_build_keyword_pattern(_NAME_CUES)})"
        rf"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}+",
        _NAME_CUES,
        listed=rf"({_build_keyword_pattern(_GIVEN_NAMES)}) (?!\1(?!\p{{L}}))",
        needs=r" \p{Lu}(?<=\p{Ll} .)",
    ),
)


def extract_candidates(text: Column) -> Column:
    """Extract the leftmost non-overlapping matches of each entity type, ordered by type and then start offset."""
    prefilters = sorted({entity.needs for entity in ENTITY_TYPES})

    def find_matches(index: int, entity: EntityType, prefilter_hits: Column) -> Column:
        values = F.when(
            prefilter_hits[prefilters.index(entity.needs)],
            F.regexp_extract_all(text, F.lit(entity.pattern), 0),
        )
        gaps = F.split(text, entity.pattern, -1).alias("gaps")
        type_index = F.lit(index).alias("kind")
        return let(
            values,
            lambda found: F.when(
                F.size(found) > 0, F.struct(type_index, found.alias("found"), gaps)
            ),
        )

    def to_candidates(matches: Column) -> Column:
        def build_candidate(value: Column, i: Column, ends: Column) -> Column:
            return F.struct(
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                matches.kind.alias("kind"),
                value.alias("value"),
                F.right(matches.gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(matches.gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            )

        segment_lengths = F.transform(
            matches.found, lambda value, i: F.length(matches.gaps[i]) + F.length(value)
        )
        end_offsets = prefix_scan(segment_lengths, operator.add)
        return let(
            end_offsets,
            lambda ends: F.transform(
                matches.found, lambda value, i: build_candidate(value, i, ends)
            ),
        )

    prefilter_flags = F.array(*(text.rlike(pattern) for pattern in prefilters))
    by_type = let(
        prefilter_flags,
        lambda hits: F.array(
            *(find_matches(i, entity, hits) for i, entity in enumerate(ENTITY_TYPES))
        ),
    )
    return F.flatten(F.transform(F.array_compact(by_type), to_candidates))


def format_vote(candidate: Column) -> Column:
    """Vote 1 if the value passes its entity type's strict format or checksum validation, and -1 if it fails."""
    is_valid = _dispatch_by_entity_type(
        candidate, lambda entity: entity.valid and entity.valid(candidate.value)
    )
    return F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0))


def filler_vote(candidate: Column) -> Column:
    """Vote -1 for placeholder values, such as a run of one character, sequential digits or a repeated word."""
    return -candidate.value.rlike(
        r"(\w)\1{6}|1234567|EXAMPLE|(?<!\p{L})(\p{L}++) \2(?!\p{L})"
    ).cast("int")


def gazetteer_vote(candidate: Column) -> Column:
    """Vote 1 for a known name, provider or prefix, and -1 for the name of a location or organisation."""
    is_listed = _dispatch_by_entity_type(
        candidate, lambda entity: entity.listed and candidate.value.rlike(entity.listed)
    )
    return (
        F.when(candidate.value.rlike(_build_keyword_pattern(_NON_PERSON_WORDS)), -1)
        .when(is_listed, 1)
        .otherwise(0)
    )


def cue_vote(candidate: Column) -> Column:
    """Vote 1 if one of the three preceding words is a cue word for the candidate's entity type."""
    return _dispatch_by_entity_type(
        candidate, lambda entity: _follows_cue(candidate, entity.cues, 2)
    ).cast("int")


def impersonal_vote(candidate: Column) -> Column:
    """Vote -1 if the value is preceded by a non-PII cue (e.g. version, order or hash) or followed by a unit."""
    return -(
        _follows_cue(candidate, _NON_PII_CUES, 1)
        | candidate.after.rlike(f"^ ?{_build_keyword_pattern(_UNITS)}")
    ).cast("int")


LABELERS = {
    "format": format_vote,
    "filler": filler_vote,
    "gazetteer": gazetteer_vote,
    "cue": cue_vote,
    "impersonal": impersonal_vote,
}

# Features used by the final classifier in addition to the entity type and labeler votes.
CANDIDATE_FEATURES: dict[str, Callable[[Column], Column]] = {
    "assigned": lambda candidate: candidate.before.rlike(r"""[:=] ?["']?\z"""),
    "glued": lambda candidate: candidate.before.rlike(r"\w\z")
    | candidate.after.rlike(r"^\w"),
    "opens_sentence": lambda candidate: candidate.before.rlike(r"(?:^|[.!?] |\n)\z"),
    "long": lambda candidate: F.length(candidate.value) > 24,
}


def _follows_cue(candidate: Column, cues: str, max_gap_words: int) -> Column:
    return candidate.before.rlike(
        rf"(?iu){_build_keyword_pattern(cues)}(?:\P{{L}}++\p{{L}}++){{0,{max_gap_words}}}\P{{L}}*+\z"
    )


def _dispatch_by_entity_type(
    candidate: Column, rule: Callable[[EntityType], Column | None]
) -> Column:
    """Evaluate the rule for the candidate's entity type, or return null if that type has no rule."""
    rules = ((index, rule(entity)) for index, entity in enumerate(ENTITY_TYPES))
    return F.coalesce(
        *(
            F.when(candidate.kind == index, value)
            for index, value in rules
            if value is not None
        )
    )

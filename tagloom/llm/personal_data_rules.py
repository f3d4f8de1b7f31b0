"""What may be personal data, and the labelers that vote on it.

Patterns are Java's. Their possessive repeats and look-behinds keep the search linear and free of recursion on any text.
Conditions are SQL over a candidate's `kind`, `value`, `digits`, and the lower-cased text `before` and `after` it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from tagloom.functions.quoting import sql_text

# Gazetteers for English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Andreas Anna Antonio Barbara Carlos Carmen Charles Christine Claire Daniel David Elena Elizabeth Emily Emma
    Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer John José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Louis Lucía Manuel Maria María Marie Mary Michael Michel Mohammed Monika Nathalie Nicolas Olivia
    Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William
    Wolfgang
"""
IMPERSONAL_WORDS = """
    Avenue Bank City Company County Foundation General Group Inc Institute International License Ltd National New North
    Public Republic Road Saint San South States Street The United University Version
"""
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
MAIL_ENDINGS = "at ch com de edu es eu fr gov info io net org uk"
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91 886"
CARD_ISSUERS = "4 34 35 37 51 52 53 54 55 62 65 6011"
IBAN_COUNTRIES = "AT BE CH DE ES FR GB IE IT LU NL PL PT"
LOCAL_NETWORKS = r"0\. 10\. 127\. 169\.254\. 192\.168\. 255\."

# Context words that count as evidence for or against a candidate.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
GREETINGS = "Call Contact Dear Hallo Hello Hi Hola Regards Thanks"
NUMBER_LABELS = "build code commit invoice isbn item model order part ref release section serial sku ticket version"
UNITS = "bytes dollars eur euros kg km miles ms people seconds times units usd"


def _one_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _rlike_sql(column: str, pattern: str) -> str:
    return f"{column} RLIKE {sql_text(pattern)}"


@dataclass(frozen=True)
class EntityKind:
    """Detection rules for one entity kind. `pattern` extracts candidates from texts that pass the `gate` prefilter.

    `valid` is the validation condition, `layout` matches the typical format, `listed` matches gazetteer entries and
    `cues` lists common preceding words. A valid candidate of a `certain` kind is personal data regardless of the votes.
    """

    pattern: str
    cues: str
    valid: str = "false"
    layout: str = "(?!)"
    listed: str = "(?!)"
    gate: str = "has_digits"
    certain: bool = False


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_LUHN_SQL = """
    aggregate(
        transform(split(reverse(digits), ''), (digit, i) -> CAST(digit AS int) * (i % 2 + 1)),
        0, (total, term) -> total + term - IF(term > 9, 9, 0)) % 10 = 0
"""
_MOD_97_SQL = """
    aggregate(
        transform(split(replace(substr(value, 5) || left(value, 4), ' '), ''), sign -> CAST(conv(sign, 36, 10) AS int)),
        0, (rest, term) -> (rest * IF(term > 9, 100, 10) + term) % 97) = 1
"""
_MAIL_CUES = "contact correo courriel e-mail email mail reach write"
_PHONE_CUES = (
    "call cell fax mobile phone reach tel telefon telephone teléfono téléphone"
)

KINDS = {
    "email": EntityKind(
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _MAIL_CUES,
        valid="true",
        layout=r"\.[A-Za-z]{2,}$",
        listed=rf"(?i)\.{_one_of(MAIL_ENDINGS)}$",
        gate="contains(text, '@')",
        certain=True,
    ),
    "ip": EntityKind(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "address client connected host ip login user",
        valid=_rlike_sql(
            "value",
            r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.|$)){4}+$",
        ),
        layout=r"^[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}$",
        certain=True,
    ),
    "card": EntityKind(
        r"[0-9](?:[ -]?[0-9]){8,}+",
        "account amex card carte karte konto mastercard tarjeta visa",
        valid=f"IF(length(digits) BETWEEN 13 AND 19, {_LUHN_SQL}, false)",
        layout=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$",
        listed=rf"^(?=(?:[0-9][ -]?){{15,16}}$){_one_of(CARD_ISSUERS)}",
        certain=True,
    ),
    "phone": EntityKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        valid="length(digits) BETWEEN 9 AND 15",
        layout=r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){2,5}$",
        listed=rf"^\+{_one_of(CALLING_CODES)}[ (-]",
        gate="contains(text, '+')",
        certain=True,
    ),
    "local_phone": EntityKind(
        r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        _PHONE_CUES,
        valid=_rlike_sql("digits", "^[2-9]..[2-9]"),
        layout=r"^(?:\(...\) |...-)...-",
    ),
    "national_id": EntityKind(
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "security social ssn taxpayer",
        valid=_rlike_sql("value", "^(?!000|666|9)...-(?!00)..-(?!0000)"),
    ),
    "iban": EntityKind(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?",
        "account bank compte cuenta iban konto transfer",
        valid=_MOD_97_SQL,
        listed=f"^{_one_of(IBAN_COUNTRIES)}",
    ),
    "address": EntityKind(
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_one_of(STREET_TYPES)}\b",
        "address deliver home lives living moved resides ship",
        listed=f"{_one_of(STREET_TYPES)}$",
    ),
    "name": EntityKind(
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_one_of(TITLES + ' ' + GREETINGS)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        f"{GREETINGS} author customer name named patient signed",
        listed=f"^{_one_of(GIVEN_NAMES)} ",
        gate="true",
    ),
}


def condition_by_kind(conditions: Mapping[str, str]) -> str:
    """Build a SQL CASE expression that evaluates the condition for each kind, defaulting to false."""
    branches = " ".join(
        f"WHEN {sql_text(kind)} THEN {condition}"
        for kind, condition in conditions.items()
    )
    return f"CASE kind {branches} ELSE false END"


def _vote_sql(yes: str = "false", no: str = "false") -> str:
    return f"CASE WHEN {no} THEN -1 WHEN {yes} THEN 1 ELSE 0 END"


def _preceded_by(words: str, max_gap: int) -> str:
    """Build a SQL condition that one of `words` precedes the candidate with at most `max_gap` words in between."""
    return _rlike_sql(
        "before", rf"(?U)\b{_one_of(words.lower())}\b(?:[^\w\n]+\w+){{0,{max_gap}}}\W*$"
    )


LABELERS = {
    # Regular expressions and checksums.
    "formal_test": _vote_sql(
        "valid",
        "NOT valid AND (kind IN ('ip', 'phone', 'national_id', 'iban') OR kind = 'card' AND length(digits) != 16)",
    ),
    "usual_layout": _vote_sql(
        condition_by_kind(
            {name: _rlike_sql("value", kind.layout) for name, kind in KINDS.items()}
        ),
        _rlike_sql("digits", r"^(.)\1{8}|^0?12345678|0{8}$"),
    ),
    # Gazetteers.
    "listed_as_personal": _vote_sql(
        condition_by_kind(
            {name: _rlike_sql("value", kind.listed) for name, kind in KINDS.items()}
        )
    ),
    "unknown_name": _vote_sql(
        no=f"kind = 'name' AND NOT ({_rlike_sql('value', KINDS['name'].listed)} OR {_preceded_by(TITLES, 0)})"
    ),
    "listed_as_impersonal": _vote_sql(
        no=condition_by_kind(
            {
                "name": _rlike_sql("value", rf"\b{_one_of(IMPERSONAL_WORDS)}\b"),
                "ip": _rlike_sql("value", f"^{_one_of(LOCAL_NETWORKS)}"),
            }
        )
    ),
    # Context.
    "cue_before": _vote_sql(
        condition_by_kind(
            {name: _preceded_by(kind.cues, 2) for name, kind in KINDS.items()}
        )
    ),
    "title_before": _vote_sql(f"kind = 'name' AND {_preceded_by(TITLES, 0)}"),
    "counts_something": _vote_sql(
        no=f"digits != '' AND ({_preceded_by(NUMBER_LABELS, 1)} OR {_rlike_sql('after', rf'^ ?{_one_of(UNITS)}\b')})"
    ),
    "inside_a_word": _vote_sql(
        no=f"{_rlike_sql('before', r'[\p{L}\p{N}_]\z')} OR {_rlike_sql('after', r'^[\p{L}\p{N}_]')}"
    ),
}

# Classifier features used in addition to the labeler votes.
FEATURES = (
    *(f"kind = {sql_text(name)}" for name in KINDS),
    "value = digits",
    _rlike_sql("before", r":\s*\z"),
    _rlike_sql("before", r"(?:^|[.!?\n])\s*\z"),
)

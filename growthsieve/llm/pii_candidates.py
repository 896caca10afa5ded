"""PII span generators, validation for rule-based matches, and feature extraction for model-scored candidates.

The patterns use possessive quantifiers and only start matching at the beginning of a character run. They match the
same text as their backtracking equivalents, but run in linear time and constant stack space on arbitrarily long runs
of letters or digits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    transform,
    translate,
    when,
)

from growthsieve.llm.spans import SpanGenerator

# Matches that pass `is_valid` are treated as PII regardless of context.
RULE_BASED_GENERATORS = (
    SpanGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanGenerator("ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    SpanGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    SpanGenerator("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
)

_AT_PATTERN = r"(?: ?[\[(]at[\])] ?| at |@)"
_DOT_PATTERN = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
# Password keywords, and words that may link a keyword to its value, in English, German, French and Spanish.
_PASSWORD_KEYWORDS = (
    "password|passphrase|passcode|passwd|pwd|passwort|kennwort|mot de passe|contraseña"
)
_LINKING_WORDS = "is|was|to|ist|lautet|est|es"
# Evaluated at every character of every text, so it starts with a single character class instead of an alternation.
_PASSWORD_PHRASE_PATTERN = (
    rf"[PpWwCc](?i:ass|wd|ort|ontras)\p{{L}}{{0,6}}+(?:=| (?iu:{_LINKING_WORDS}) )"
)
# Tuned for recall. These overlap and produce many false positives, which the classifier must filter out.
CANDIDATE_GENERATORS = (
    SpanGenerator("account", "[0-9]", r"(?<!\w)[0-9](?:[ -]?[0-9]){11,18}(?!\w)"),
    SpanGenerator(
        "iban",
        "[0-9]",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    SpanGenerator(
        "ssn", "[0-9]", r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
    ),
    SpanGenerator(
        "local_phone", "[0-9]", r"(?<!\w)\(?[0-9](?:\)?[ ./-]?[0-9]){6,13}(?!\w)"
    ),
    SpanGenerator(
        "ipv6", "[:=]", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)"
    ),
    SpanGenerator(
        "secret",
        "[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]{20,}+={0,2}",
    ),
    SpanGenerator("password", "[:=]", r"""(?<=[:=] ?["']?)[^\s"'/:=][^\s"']*+"""),
    SpanGenerator(
        "password",
        _PASSWORD_PHRASE_PATTERN,
        rf"""(?iu)(?<=[ "'=])(?<=(?:{_PASSWORD_KEYWORDS})(?: (?:{_LINKING_WORDS}) |=)["']?)[^\s"']++""",
    ),
    SpanGenerator(
        "spelled_email",
        r"(?i)[\[( ](?:dot[\]) ]|at[\])])",
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}[a-z0-9-]{{1,63}}+(?:{_DOT_PATTERN}[a-z]{{2,24}}+){{1,4}}",
    ),
)

# Context keywords that indicate PII or a non-sensitive identifier, in English, German, French and Spanish.
_PERSONAL_CUES = (
    "card|visa|mastercard|amex|account|karte|konto|carte|compte|tarjeta|cuenta|iban",
    "ssn|social security",
    "call|phone|tel|telephone|mobile|cell|fax|telefon|téléphone|teléfono",
    "e?mail|contact|write|host|address",
)
_NON_PII_CUES = (
    "order|invoice|tracking|serial|isbn|sku|ref|item|bestellung|rechnung|commande|facture|pedido|factura|"
    "commit|sha1|sha256|md5|checksum|uuid|version|build|total|timestamp"
)
# Only matched directly before a value: password keywords, credential keywords, and two groups that often mean neither.
_SECRET_CUES = (
    _PASSWORD_KEYWORDS,
    "(?:api|access|secret|private|auth|client)[ _-]?(?:key|token|secret)|bearer|_secret|_token",
)
_AMBIGUOUS_CUES = ("secret|token", "key")
# Placeholder values in code, forms and templates, and code expressions such as attribute access or calls.
_PLACEHOLDER_PATTERN = r"(?i)^(?:[$%<{\[(]|[*x.]++$|your|(?:none|null|nil|true|false|str|string|required|optional|hidden|password)\W*+$)"
_CODE_EXPRESSION_PATTERN = (
    r"^[A-Za-z_]++(?:(?:\.[A-Za-z_]++)++[,;:)]*+$|(?:\.[A-Za-z_]++)*+[(\[])"
)


def is_valid(match: Column) -> Column:
    """Return whether a ``RULE_BASED_GENERATORS`` match passes validation.

    IP octets must be at most 255, card numbers must have 14 to 19 digits and pass the Luhn check, and phone numbers
    must have 10 to 15 digits.
    """
    kind = match["span"]["kind"]
    value = match["value"]
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )
    return (
        when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def features(match: Column) -> Column:
    """Build the feature array for a ``CANDIDATE_GENERATORS`` match from its kind, format and context."""
    value = match["value"]
    before = match["before"]
    after = match["after"]
    any_cue = "|".join([*_PERSONAL_CUES, _NON_PII_CUES])

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    def is_preceded_by(cues: str) -> Column:
        """Check for a preceding cue in the same sentence, with at most three short non-cue words in between."""
        non_cue_word = (
            rf"\P{{L}}++(?!(?:{any_cue})s?\b)(?<!\p{{L}}{{4}}[.!?] )\p{{L}}{{1,7}}+"
        )
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})s?(?:{non_cue_word}){{0,3}}\P{{L}}*+$"
        )

    def is_assigned_to(cues: str) -> Column:
        return before.rlike(
            rf"""(?iu)(?:{cues})["']? ?(?:[:=]|{_LINKING_WORDS})? ?["']?$"""
        )

    feature_cols = [
        *(
            match["span"]["kind"] == kind
            for kind in dict.fromkeys(
                generator.kind for generator in CANDIDATE_GENERATORS
            )
        ),
        length(value),
        *map(
            count_matches,
            (
                "[0-9]",
                "[A-Z]",
                "[a-z]",
                " ",
                "-",
                r"\.",
                "[:/]",
                r"[(\[]",
                "[0-9][A-Za-z]",
            ),
        ),
        length(regexp_extract(value, "[0-9]+", 0)),
        length(regexp_extract(reverse(value), "[0-9]+", 0)),
        value.rlike(r"^\(?0"),
        value.rlike(r"^[\p{XDigit}-]++$"),
        value.rlike(r"^(?:19|20)\d\d[ ./-]|^\d\d[./-]\d\d[./-](?:19|20)?\d\d(?: |$)"),
        value.rlike(r"^\p{L}\p{Ll}*+(?:[-_]\p{Ll}++)*+[.,;:!?)]*+$"),
        value.rlike(_PLACEHOLDER_PATTERN) | value.rlike(_CODE_EXPRESSION_PATTERN),
        *map(is_preceded_by, (*_PERSONAL_CUES, _NON_PII_CUES)),
        *map(is_assigned_to, (*_SECRET_CUES, *_AMBIGUOUS_CUES)),
        before.rlike(r"""[:=] ?["']?$"""),
        before.rlike(r"[$€£#] ?$|[0-9][.,]$"),
        after.rlike(r"^[.,:][0-9]|^ ?(?:[%€]|(?:km|kg|ms|EUR|USD)\b)"),
    ]
    return array(*[feature.cast("double") for feature in feature_cols])


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0

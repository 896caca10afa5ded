"""Synthetic labelled examples for training the PII model when no annotated text is available.

Random values in PII formats, along with non-PII hard negatives, are inserted into corpus passages with or without
a preceding context cue. None of the values is real personal data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    map_from_arrays,
    pmod,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from growthsieve.llm.batches import text_or_empty
from growthsieve.llm.spans import CONTEXT_CHARS

_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Maps each template placeholder to the alphabet that its random replacement is drawn from.
_ALPHABETS = {
    "#": "0123456789",
    "~": _LOWERCASE_LETTERS,
    "^": _LOWERCASE_LETTERS.upper(),
    "%": "0123456789abcdef",
    "&": "0123456789ABCDEF",
    "*": f"0123456789{_LOWERCASE_LETTERS}{_LOWERCASE_LETTERS.upper()}",
}

_LONG_NUMBER_TEMPLATES = (
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
)
_DIGEST_TEMPLATES = ("%" * 32, "%" * 40, "%" * 64, "&" * 32, "&" * 40)
_WORD_TEMPLATES = (
    "~",
    "~~~",
    "~" * 6,
    "~" * 11,
    "^~~~~~~~",
    "~~~~~~~,",
    "~~~~~~~~.",
    "~~~~-~~~~~",
    "~~~~_~~",
)
_PASSWORD_TEMPLATES = (
    "~~~##",
    "~~~~~~##",
    "^~~~~#!~~",
    "^~~~~~####!",
    "~#~~#~.",
    "*#*^" * 3,
    "^~~~#-" * 20,
    "*#*^" * 20,
)
_NON_SECRET_TEMPLATES = (
    *(
        "~~~~~~~~.~~~~~~~~~~(#))",
        "~~~_~~~~()",
        "~~.~~~~~~~[",
        "~~~~.~~~~~~~~",
        "~~~~~(",
        "~~~~~~.~~~.~~~~~,",
    ),
    *(
        "$^^_^^^^",
        "${^^^^^^}",
        "<~~~~~~~~>",
        "{{",
        "None",
        "null,",
        "string;",
        "true",
        "required",
        "xxxxxxxx",
    ),
)
_PASSWORD_FIELDS = (
    "password: ",
    "pwd=",
    'PASSWORD = "',
    "Passwort: ",
    "mot de passe : ",
    '"db_password": "',
)
_PASSWORD_SENTENCES = ("my password is ", "Kennwort lautet ", "set the passphrase to ")
_CREDENTIAL_FIELDS = ("API_KEY=", "client_secret: ", 'auth token = "')
_AMBIGUOUS_FIELDS = ("key: ", "key=", 'key = "', "token: ", "token = ", "secret: ")
# Each entry is (is PII, value templates, context cues that may directly precede the value).
_EXAMPLE_FAMILIES = (
    (
        True,
        _LONG_NUMBER_TEMPLATES,
        ("", "", "", "card number: ", "Visa ", "account no. ", "Karte ", "tarjeta "),
    ),
    (
        True,
        (
            "^^## #### #### #### #### ##",
            "^^##" + "#" * 18,
            "^^## ^^^^ #### #### #### ##",
        ),
        ("", "IBAN: ", "Konto "),
    ),
    (True, ("###-##-####",), ("", "SSN ", "social security number: ")),
    (True, ("#" * 9, "### ## ####"), ("SSN: ", "social security number is ")),
    (
        True,
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #######",
            "0# ## ## ## ##",
            "0#### ######",
        ),
        ("", "", "call ", "Phone: ", "Tel. ", "téléphone "),
    ),
    (
        True,
        ("#" * 10, "###-####", "### ### ###", "### ### ####"),
        ("call ", "phone number ", "Tel: ", "teléfono "),
    ),
    (
        True,
        (":".join(["%%%%"] * 8), "2###:%%%::%%%%:%%", "fe80::%%%%:%%%:%%%%:%%%%"),
        ("", "host ", "address: "),
    ),
    (
        True,
        (*_DIGEST_TEMPLATES, "*" * 24, "*" * 40),
        ('token = "', "secret: ", "Bearer ", "access key '", *_CREDENTIAL_FIELDS),
    ),
    (True, ("~~~_" + "*" * 36, "~~-" + "*" * 48), ("", "token ", 'key = "')),
    (True, (*_WORD_TEMPLATES, *_PASSWORD_TEMPLATES, "######"), _PASSWORD_FIELDS),
    (True, _PASSWORD_TEMPLATES, (*_PASSWORD_SENTENCES, *_CREDENTIAL_FIELDS)),
    (False, _WORD_TEMPLATES, (*_PASSWORD_SENTENCES, *_AMBIGUOUS_FIELDS)),
    (
        False,
        _NON_SECRET_TEMPLATES,
        (*_PASSWORD_FIELDS, *_CREDENTIAL_FIELDS, *_AMBIGUOUS_FIELDS),
    ),
    (
        False,
        ("#", "####", "^", "^#", "~~~~#", "#.#)", "^^^^^"),
        (*_AMBIGUOUS_FIELDS, "port: ", "x="),
    ),
    (
        True,
        (
            "~~~~~ [at] ~~~~~~ [dot] ~~~",
            "~.~~~~(at)~~~~~.~~",
            "~~~~## at ~~~~~ dot ~~~",
        ),
        ("", "mail ", "contact: "),
    ),
    (
        False,
        (*_LONG_NUMBER_TEMPLATES, "#" * 9, "#" * 10, "###-###-####"),
        ("order ", "tracking number: ", "Rechnung ", "ref #"),
    ),
    (
        False,
        ("978-#-###-#####-#", "978" + "#" * 10, "1" + "#" * 12, "^^##" + "#" * 8),
        ("", "ISBN ", "serial "),
    ),
    (
        False,
        (
            "20##-0#-1#",
            "1#.0#.19##",
            "0#/2#/20##",
            "1#/0#/##",
            "19##-20##",
            "20##-0#-2# 1#:3#",
            "1#:2#:3#",
        ),
        ("", "", "Date: "),
    ),
    (
        False,
        (
            "####",
            "#####",
            "#" * 7,
            "#" * 9,
            "#" * 10,
            "## ###",
            "## ### ###",
            "##.###.### €",
            "##.####",
            "###-###",
        ),
        ("", "", "$", "total: "),
    ),
    (
        False,
        (
            "#." + "#" * 15,
            "0." + "#" * 16,
            "1# 2# 3# 4# 5# 6# 7# 8#",
            "#.# #.# #.# #.#",
        ),
        ("", "x = "),
    ),
    (False, ("1#.##.####", "##.#.####.###", "#.#.## #.##.# #.#.#"), ("", "version ")),
    (
        False,
        (*_DIGEST_TEMPLATES, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%"),
        ("", "commit ", "sha256: ", 'checksum = "', "id="),
    ),
    (
        False,
        (
            "~~~/20##/0#/~~~~~-~~~~~~~-~~~",
            "~~~~~~_~~~~~~~_~~~~_20##",
            "~~~/~~~~~~~~/^^^^^^^-#",
        ),
        ("", "www.", "file: "),
    ),
    (
        False,
        (*_WORD_TEMPLATES, *_PASSWORD_TEMPLATES[:-1], *_NON_SECRET_TEMPLATES),
        ("Note: ", "name=", 'class="', "said: ", "Contact: "),
    ),
    (False, ("~~~~ at ~~~~~~.~~~", "~~~~~~~ at ~~~.~~~~~.~~"), ("",)),
)


def generate_synthetic_examples(
    docs: DataFrame, count: int = 12_000, max_passages: int = 256
) -> DataFrame:
    """Generate ``count`` short texts labelled with their PII ``spans``, deterministically for a given corpus.

    Context comes from up to ``max_passages`` passages, sampled by hash from all of ``docs``. Only plain-word
    passages are used, to avoid introducing unlabelled PII. If there are none, the values get no passage context.
    """
    text = text_or_empty()
    passage = substr(
        text, pmod(xxhash64(text), length(text) + 1).cast("int"), lit(2 * CONTEXT_CHARS)
    )
    plain_df = docs.select(passage.alias("passage")).filter(
        col("passage").rlike(r"^[\p{L}\s.,!?]+$")
    )
    passages = [
        row.passage
        for row in plain_df.orderBy(xxhash64("passage"), "passage").take(max_passages)
    ]

    families = [
        struct(*map(lit, (is_pii, list(templates), list(cues))))
        for is_pii, templates, cues in _EXAMPLE_FAMILIES
    ]
    families = array(*families).cast(
        "array<struct<personal: boolean, formats: array<string>, cues: array<string>>>"
    )
    cue = _pick_by_hash(col("family.cues"), "cue")
    context = _pick_by_hash(split(lit("|".join(passages)), r"\|"), "passage")
    parts_df = (
        docs.sparkSession.range(count)
        .withColumn("family", _pick_by_hash(families, "family"))
        .select(
            "family.personal",
            concat_ws(" ", substring(context, 1, CONTEXT_CHARS), cue).alias("before"),
            _fill_template(_pick_by_hash(col("family.formats"), "format")).alias(
                "value"
            ),
            substring(context, CONTEXT_CHARS + 1, CONTEXT_CHARS).alias("after"),
        )
    )
    span = struct(
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    return parts_df.select(
        concat("before", "value", lit(" "), "after").alias("text"),
        array_repeat(span, col("personal").cast("int")).alias("spans"),
    )


def _pick_by_hash(options: Column, seed: str) -> Column:
    return options[pmod(xxhash64("id", lit(seed)), size(options)).cast("int")]


def _fill_template(template: Column) -> Column:
    alphabets = map_from_arrays(lit(list(_ALPHABETS)), lit(list(_ALPHABETS.values())))

    def sample_char(template_char: Column, index: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, template_char), template_char)
        return substr(
            alphabet,
            pmod(xxhash64("id", index), length(alphabet)).cast("int") + 1,
            lit(1),
        )

    return concat_ws("", transform(split(template, ""), sample_char))

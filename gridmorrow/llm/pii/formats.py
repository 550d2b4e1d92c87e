"""Synthetic training data generated from known PII formats, for users without annotated texts.

Real PII can rarely be retained for training, so the baseline model is trained on random values in PII
formats and similar non-PII formats (hard negatives), embedded in typical context templates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmorrow.llm.pii.candidates import luhn_remainder

# Placeholders: # is a digit, N a digit from 2 to 9, H a hex digit, W a word and L the Luhn check digit.
PLACEHOLDER_VALUES = {
    "#": list("0123456789"),
    "N": list("23456789"),
    "H": list("0123456789abcdef"),
    "W": "anna ben chris dana eli kim lee maria noor sam north river studio works".split(),
}
# In a context template, {} is the placeholder for the value.
NEUTRAL_TEMPLATES = (
    "{}",
    "W W {} W W",
    "W W: {}.",
    "W ({}) W",
    "W W, {}, W",
    "W.\n{}\nW",
    "W ## {} W",
)

# Each entry is (kind, value formats, context templates). The kind is None for hard negatives.
FORMAT_FAMILIES = (
    (
        "email",
        (
            *(
                "W.W@W.com",
                "W##@W.W.org",
                "Wé@W.fr",
                "W@Wü.de",
                "W @ W.net",
                "W [at] W [dot] com",
            ),
            *(
                "W(at)W.org",
                "W.W (at) W (dot) ch",
                "W at W dot com",
                "W## AT W DOT W DOT edu",
            ),
        ),
        (*NEUTRAL_TEMPLATES, "Email: {}", "write to {} W", "contact {}."),
    ),
    (
        "ip",
        (
            *(
                "1##.##.1##.#",
                "N#.1##.#.1##",
                "1##[.]##[.]#[.]1##",
                "N#.##.1##[.]##",
                "fe80::HHH:HHHH:HHHH:HHHH",
            ),
            *(
                "2HHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
                "2HHH:HHH:H:H:HH:HHHH:HHH:H",
                "2HHH:HHH::H",
            ),
        ),
        (*NEUTRAL_TEMPLATES, "IP {} W", "login from {}.", "server address: {}"),
    ),
    (
        "card",
        (
            *(
                "4##############L",
                "5##############L",
                "4###########L",
                "37############L",
                "6011###########L",
            ),
            *(
                "4### #### #### ###L",
                "5###-####-####-###L",
                "4###.####.####.###L",
                "37##.######.####L",
            ),
            *("5###/####/####/###L", "4### - #### - #### - ###L"),
        ),
        (
            *NEUTRAL_TEMPLATES,
            "card number {} W",
            "Visa: {}.",
            "credit card {} ##/##",
            "W ###-#### {} W",
        ),
    ),
    (
        "phone",
        (
            *(
                "+1 (N##) N##-####",
                "(N##) N##-####",
                "N##-N##-####",
                "N##.N##.####",
                "N## N## ####",
            ),
            *(
                "1-N##-N##-####",
                "+N# ## #### ####",
                "+N# ###/#######",
                "0N# #### ####",
                "0N## #######",
            ),
            *("0N ## ## ## ##", "(0N#) ### ####", "00N# ### ### ###", "0N##/######"),
        ),
        (*NEUTRAL_TEMPLATES, "Call {} W", "Tel. {}", "phone: {}.", "W fax {}, W"),
    ),
    (
        "phone",
        ("+1 (N##) N##-####", "N##-N##-####"),
        ("W {} ######### W", "W {} #### W"),
    ),
    (
        "phone",
        ("N##N######", "0N########"),
        ("Call {} W", "Tel. {}", "phone: {}.", "mobile number {}"),
    ),
    (
        None,
        (
            *(
                "0#.0#.20##",
                "0#/1#/19##",
                "20##-0#-1# 1#:##:##",
                "1#:##:##",
                "0.########",
                "N#.##########",
            ),
            *(
                "N##.3##.4##.#",
                "1#########",
                "N#########",
                "1############",
                "N ### ### ###",
                "N 0## ### ###",
            ),
            *(
                "HH:HH:HH:HH:HH:HH",
                "HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH",
                "a0########fHH",
                "W##########W",
            ),
            *(
                "19## 19## 20## 20##",
                "978-0-###-#####-#",
                "W at W.W",
                "W at W.com",
                "W @ #.##",
                "W at #.##",
            ),
            *("1#.#.#.#.##.#", "c4############Lb", "0.# 0.# 0.## 0.#", "0######"),
        ),
        (*NEUTRAL_TEMPLATES, "W={} W", 'W = "{}"'),
    ),
    (
        None,
        (
            "N##-N##-####",
            "N##N######",
            "0N########",
            "N##.N##.####",
            "0N##-######",
            "9###########L",
        ),
        (
            "order {} W",
            "Invoice no. {}.",
            "serial: {}",
            "tracking {}",
            "W ${} W",
            "W {} units",
            "W/W/{}",
        ),
    ),
    (
        None,
        ("4###############", "5### #### #### ####", "N###.####.####.####"),
        ("order {} W", "ref {}.", "W {} W"),
    ),
)


def generate_annotated_examples(
    spark: SparkSession, num_examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate short texts annotated with ``spans`` for :func:`~gridmorrow.llm.pii.model.fit_pii_model`."""
    choices = [
        F.struct(
            F.lit(kind).cast("string").alias("kind"),
            F.lit(fmt).alias("form"),
            F.lit(index).alias("family"),
        )
        for index, (kind, formats, _) in enumerate(FORMAT_FAMILIES)
        for fmt in formats
    ]
    templates = F.lit(
        [list(family_templates) for *_, family_templates in FORMAT_FAMILIES]
    )
    sampled = spark.range(num_examples).select(
        F.xxhash64("id", F.lit(seed)).alias("lot")
    )
    sampled = sampled.withColumn(
        "choice", _choose_by_hash(F.array(*choices), F.lit("format"))
    ).select("lot", "choice.*")
    context = F.split(
        _choose_by_hash(templates[F.col("family")], F.lit("phrase")), r"\{\}"
    )
    parts = {"before": context[0], "value": F.col("form"), "after": context[1]}
    filled = sampled.select(
        "kind",
        *(_fill_template(part, name).alias(name) for name, part in parts.items()),
    )

    check_digit = (10 - luhn_remainder(F.replace("value", F.lit("L"), F.lit("0")))) % 10
    text = F.concat(
        "before", F.replace("value", F.lit("L"), check_digit.cast("string")), "after"
    )
    start = F.length("before")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return filled.select(
        text.alias("text"),
        F.when(F.col("kind").isNotNull(), F.array(span)).alias("spans"),
    )


def _choose_by_hash(options: Column, *salts: Column) -> Column:
    return options[F.pmod(F.xxhash64("lot", *salts), F.size(options)).cast("int")]


def _fill_template(template: Column, salt: str) -> Column:
    replacements = F.create_map(
        *(F.lit(item) for pair in PLACEHOLDER_VALUES.items() for item in pair)
    )

    def fill_placeholder(char: Column, index: Column) -> Column:
        return F.when(
            char.isin(*PLACEHOLDER_VALUES),
            _choose_by_hash(replacements[char], F.lit(salt), index),
        ).otherwise(char)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")

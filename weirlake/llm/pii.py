"""Format-preserving PII pseudonymization using only Spark SQL functions, with no shuffle.

| Kind | Validation | Preserved |
| --- | --- | --- |
| `email` | pattern match | top-level domain, punctuation, case, non-ASCII letters |
| `iban` | mod-97 checksum | country code and other letters |
| `card` | 13 to 19 digits that pass the Luhn check | digit grouping |
| `account` | 16 digits that fail the Luhn check, such as a mistyped card | digit grouping and Luhn check failure |
| `ssn` | issued ranges | hyphens |
| `ipv4` | octets up to 255 | length of each octet |
| `date` | valid calendar date; `y-m-d`, `d.m.y` or `m/d/y`, zero-padded | date format |
| `phone` | 8 to 15 digits in US or international format | country code and punctuation |

For a given key, the mapping is deterministic and one-to-one, regardless of the document or the value's formatting.
Anyone with the key can reverse it. The key appears in query plans, so treat production query plans as secrets too.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirlake.llm.corpus import bind_once
from weirlake.llm.feistel import permute
from weirlake.llm.formats import PII_FORMATS, replace_matches
from weirlake.sources.exports import exported_table

SECRET_KEY_CONF = "spark.weirlake.pseudonymSecret"
INSECURE_DEFAULT_KEY = "for trials only"

_ANY_FORMAT_PATTERN = "|".join(pii_format.pattern for pii_format in PII_FORMATS)
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\d])(?<!\d\.)(?:{_ANY_FORMAT_PATTERN})(?![\p{{L}}\d]|\.\d)"
)


def pseudonymize(text: Column, key: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymized `text` (length unchanged) and the `kinds` of the replaced values, in order.

    Candidates that fail validation are left unchanged. Overlaps resolve to the leftmost match, then to the first kind
    in the module's table. Null and empty texts are returned as is, with no kinds. `inverse` restores the original.
    """

    def replace_all(replacements: Column) -> Column:
        kinds = F.array_compact(replacements["kind"])
        return F.struct(
            replace_matches(text, _CANDIDATE_PATTERN, replacements["text"]).alias(
                "text"
            ),
            kinds.alias("kinds"),
        )

    candidates = F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0)
    replaced = bind_once(
        F.transform(
            candidates,
            lambda candidate: _pseudonymize_candidate(candidate, key, inverse),
        ),
        replace_all,
    )
    unchanged = F.struct(
        text.alias("text"), F.array().cast("array<string>").alias("kinds")
    )
    return F.when(text.rlike(r"[\d@]"), replaced).otherwise(unchanged)


def pseudonymize_documents(documents: DataFrame, key: str) -> DataFrame:
    """Pseudonymize the full `text` of every row, preserving duplicate rows and all other columns."""
    return documents.withColumn(
        "text", pseudonymize(F.col("text").cast("string"), key)["text"]
    )


def get_pseudonymization_key(spark: SparkSession) -> str:
    """Read the key from the session config, falling back to a publicly known default that offers no protection."""
    return spark.conf.get(SECRET_KEY_CONF, INSECURE_DEFAULT_KEY)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with the kinds and number of values replaced."""
    documents = exported_table(spark, data_dir, "documents")
    pseudonymized = pseudonymize(F.col("text"), get_pseudonymization_key(spark))
    return documents.select("doc_id", F.inline(F.array(pseudonymized))).withColumn(
        "n_replaced", F.size("kinds").cast("long")
    )


def _pseudonymize_candidate(candidate: Column, key: str, inverse: bool) -> Column:
    """Return (kind, text) for one candidate, or a null kind and the original text if it is not valid in any format."""
    parse_results = [
        F.struct(
            F.lit(pii_format.kind).alias("kind"),
            F.when(
                candidate.rlike(f"^(?:{pii_format.pattern})$"),
                pii_format.read(candidate),
            ).alias("symbols"),
        )
        for pii_format in PII_FORMATS
    ]
    first_valid = F.get(
        F.filter(F.array(*parse_results), lambda parsed: parsed["symbols"].isNotNull()),
        0,
    )

    def build_replacement(parsed: Column) -> Column:
        kind, symbols = parsed["kind"], parsed["symbols"]

        def format_pseudonym(permuted: Column) -> Column:
            cases = F.when(kind.isNull(), candidate)
            for pii_format in PII_FORMATS:
                cases = cases.when(
                    kind == pii_format.kind, pii_format.write(candidate, permuted)
                )
            return cases

        permutation = permute(
            symbols["value"],
            symbols["radix"],
            F.concat_ws(":", kind, F.lit(key)),
            inverse,
        )
        return F.struct(
            kind.alias("kind"),
            bind_once(F.when(kind.isNotNull(), permutation), format_pseudonym).alias(
                "text"
            ),
        )

    return bind_once(first_valid, build_replacement)

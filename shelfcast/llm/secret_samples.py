"""Synthetic labelled tokens for training the secret scanner on unlabelled corpora."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import indices, let, null_to_empty
from shelfcast.llm.secret_scan import RULES

# Common words in variable names, file names and config keys.
CODE_WORDS = """
abstract access account action adapter address application array async attribute auth backup base
batch block buffer build byte cache callback channel check class client column command component
config connection content context controller count create current data database debug default
delete document download element enable engine error event exception execute export factory field
file filter format function get global group handler header http image import index input instance
interface item java json key label layout length library list listener load local lock manager max
message method model module name network node number object option output package page parse path
project property provider proxy public query queue read request resource response result schema
security server service session set size source start state status storage stream string system
table task template test text thread timeout type update user util value version view window with
worker write zone
""".split()

_TOKEN = "[A-Za-z0-9+/_-]+"
_WORDS_PER_NAME = 4
_SAMPLE_TASKS = 8


def _generate_identifiers(words: Column) -> Column:
    """Return the words plus combinations of them in common identifier, path and number formats."""
    number = F.abs(F.xxhash64(words) % 10**16).cast("string")
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    identifiers = F.array(
        F.array_join(words, "_"),
        F.upper(F.array_join(words, "_")),
        F.concat_ws("-", words, F.substring(number, 1, 4), F.substring(number, 5, 2)),
        F.concat_ws("/", F.substring(number, 1, 2), words, F.substring(number, 3, 3)),
        pascal_case,
        F.concat(pascal_case, F.substring(number, 1, 1)),
        F.concat_ws("_", words[0], number),
    )
    return F.concat(
        words, identifiers, F.array([F.lit(symbol * 4) for symbol in "+/_-"])
    )


def _generate_random_strings(seed: Column) -> Column:
    """Generate pseudorandom strings in common key encodings from a hash of the seed."""
    digest = F.sha2(seed, 512)
    base64 = F.base64(F.unhex(F.substring(digest, 1, 108)))
    alphanumeric = F.translate(base64, "+/", "")
    return F.array(
        F.substring(digest, 89, 40),
        F.upper(F.substring(digest, 1, 20)),
        F.substring(base64, 1, 36),
        F.translate(F.substring(base64, 37, 36), "+/", "-_"),
        F.upper(F.substring(alphanumeric, 1, 24)),
        F.lower(F.substring(alphanumeric, 25, 24)),
        F.reverse(F.translate(F.substring(alphanumeric, 1, 24), string.digits, "")),
    )


def build_labelled_tokens(
    documents: DataFrame, sample_documents: int = 500, names_per_document: int = 25
) -> DataFrame:
    """Build ``(token, is_secret)`` training rows for a :class:`SecretScanner`.

    Negative examples come from ``CODE_WORDS`` and from at most ``sample_documents`` texts, sampled
    by hash and stripped of rule matches. Each text contributes at most ``names_per_document``
    evenly spaced word groups. Each group also seeds random strings used as positive examples.
    """
    texts = documents.select(null_to_empty("text").alias("text"))
    texts = texts.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40)
    candidates = texts.filter(
        F.col("draw") * documents.count() < 2 * sample_documents
    ).distinct()
    sample = (
        candidates.orderBy("draw", "text")
        .limit(sample_documents)
        .repartition(_SAMPLE_TASKS)
    )
    redacted = F.regexp_replace(
        "text", "|".join(f"(?:{rule.pattern})" for rule in RULES), " "
    )

    def sample_word_groups(words: Column) -> Column:
        count = F.least(
            F.lit(names_per_document), F.ceil(F.size(words) / _WORDS_PER_NAME)
        )
        starts = F.transform(
            indices(count), lambda i: (i * F.size(words) / count).cast("int")
        )
        return F.transform(
            starts, lambda start: F.slice(words, start + 1, _WORDS_PER_NAME)
        )

    tokens = F.regexp_extract_all(redacted, F.lit(_TOKEN), 0)
    corpus_groups = sample.select(
        F.explode(let(tokens, sample_word_groups)).alias("words")
    )
    vocabulary = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    word_ids = [
        F.pmod(F.hash("id", F.lit(i)), F.lit(len(CODE_WORDS)))
        for i in range(_WORDS_PER_NAME)
    ]
    code_groups = documents.sparkSession.range(
        0, 20 * len(CODE_WORDS), 1, _SAMPLE_TASKS
    ).select(F.array([vocabulary[word_id] for word_id in word_ids]).alias("words"))
    words = F.col("words")
    tokens_by_label = F.create_map(
        F.lit(False),
        _generate_identifiers(words),
        F.lit(True),
        _generate_random_strings(F.array_join(words, " ")),
    )
    return (
        corpus_groups.union(code_groups)
        .select(F.explode(tokens_by_label).alias("is_secret", "tokens"))
        .select(F.explode("tokens").alias("token"), "is_secret")
    )

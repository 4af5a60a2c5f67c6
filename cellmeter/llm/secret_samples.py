"""Synthetic training data for the secret scanner, for corpora without labelled samples."""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common words in source code identifiers and paths.
IDENTIFIER_WORDS = """
abstract access account action adapter add address admin amd64 api app application archive argument
array async attribute authentication authorization backup base64 batch block buffer build builder
button cache callback change channel check child class click client close collection column command
component config configuration connection container content context control controller convert count
create current customer data database date debug default delete description development device
directory display docs document download element enable encoding engine environment error event
exception execute export factory field file filter find first float32 format function get global
graph group handler header helper http identifier image implementation import index information
initialize input instance int64 interface internal international item java json key label last layout
length library limit linux list listener load local location logger main manager map max message
method model module name network next node notification number object open operation option order
output package page parameter parse path pointer position process production project property provider
proxy public python query queue read release remove report repository request resource response result
return schema search security select server service session set settings sha256 size source src start
state static status storage stream string system table template test text thread time timeout
transaction type update url user utf8 util validation value version view window with work write x86
""".split()

# Common alphabets for keys and tokens.
RANDOM_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)


def generate_training_samples(
    docs: DataFrame,
    samples_per_class: int = 12_000,
    doc_sample_size: int = 2_000,
    max_words: int = 20_000,
) -> DataFrame:
    """Generate ``sample, is_random`` rows of random strings and identifiers in common naming styles.

    Identifiers are built from ``IDENTIFIER_WORDS`` and from up to ``max_words`` plain words taken from
    about ``doc_sample_size`` documents, so long words in the corpus's languages are not flagged as random.
    The output is deterministic for a given set of documents.
    """
    sampling_modulus = docs.count() // doc_sample_size + 1
    corpus_words = (
        docs.filter(F.pmod(F.xxhash64("doc_id"), sampling_modulus) == 0)
        .select(
            F.explode(
                F.regexp_extract_all("text", F.lit(r"\b([A-Z]?[a-z]{2,15})\b"))
            ).alias("word")
        )
        .distinct()
        .orderBy(F.xxhash64("word"), "word")
        .limit(max_words)
    )
    vocabularies = (
        IDENTIFIER_WORDS,
        [row.word for row in corpus_words.collect()] or IDENTIFIER_WORDS,
    )
    rng = random.Random(0)
    identifiers = [
        _generate_identifier(rng, rng.choice(vocabularies))
        for _ in range(samples_per_class)
    ]
    random_keys = [
        "".join(rng.choices(rng.choice(RANDOM_ALPHABETS), k=40))
        for _ in range(samples_per_class)
    ]
    labels = [False] * samples_per_class + [True] * samples_per_class
    return docs.sparkSession.createDataFrame(
        pa.table({"sample": identifiers + random_keys, "is_random": labels})
    )


def _generate_identifier(rng: random.Random, vocabulary: list[str]) -> str:
    convert_case = rng.choice([str.lower, str.lower, str.upper, str.capitalize])
    parts = [
        convert_case(word) for word in rng.choices(vocabulary, k=rng.randint(2, 5))
    ]
    if rng.random() < 0.25:
        date = (
            f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 31):02}"
        )
        numeric_part = rng.choice(
            [
                f"v{rng.randint(1, 9)}",
                str(rng.randrange(1000)),
                date,
                date.replace("-", ""),
            ]
        )
        parts.insert(rng.randint(1, len(parts)), numeric_part)
    return rng.choice(["", "", "_", "-", "/"]).join(parts)

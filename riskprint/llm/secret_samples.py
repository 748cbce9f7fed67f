"""Generate labelled training samples for the character models when a corpus has no labels."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    sequence,
    split,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from riskprint.llm.texts import clean_text

# Alphabets commonly used for keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Characters that are repeated in separator lines and placeholders.
FILLERS = "-_+/0xXfFaA"

# Words that are common in the names of variables, functions, settings and paths.
CODE_WORDS = """
    abstract access account action adapter add address application argument array async attribute authentication
    background base buffer build button cache callback change check child class client close collection column command
    component config connection container content context controller count create current data database default
    delete description directory display document download element enable encoding entry environment error event
    exception execute export factory field file filter find first format frame function generate get global group
    handler header height helper http identifier image implementation import index information initialize input
    instance interface internal item java json key label layout length library limit list listener load local logger
    manager maximum message method minimum model module name network next node number object offset option output
    package page parameter parse path policy position process profile project property provider public query queue
    read record reference register remove repository request resource response result retry return schema search
    select server service session set settings size source start state static status storage stream string style
    system table target template test text thread timeout transaction type update url user util validate value version
    view width window worker wrapper write
""".split()


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 2_000, num_generated: int = 20_000
) -> DataFrame:
    """Build a training set of ``sample`` strings labelled with ``is_random``.

    Positives are ``num_generated`` synthetic keys over common alphabets. Negatives are the same number of
    synthetic identifiers in common naming styles, plus the distinct words and numbers from up to ``max_documents``
    full documents, sampled by id hash. This lets the non-random model learn the languages of the corpus.
    """
    ids_df = docs.sparkSession.range(num_generated)

    def random_index(num_choices: int, *salts: Column | str) -> Column:
        return pmod(xxhash64("id", *map(lit, salts)), num_choices).cast("int")

    alphabet = array(*map(lit, KEY_ALPHABETS))[
        random_index(len(KEY_ALPHABETS), "alphabet")
    ]
    characters = transform(
        sequence(lit(1), lit(32)),
        lambda pos: substring(alphabet, random_index(length(alphabet), pos) + 1, 1),
    )
    keys_df = ids_df.select(
        array_join(characters, "").alias("sample"), lit(True).alias("is_random")
    )

    vocabulary = split(lit(" ".join(CODE_WORDS)), " ")
    positions = sequence(lit(0), random_index(3, "parts") + 1)
    parts = transform(
        positions, lambda pos: vocabulary[random_index(len(CODE_WORDS), pos)]
    )
    digits = substring(
        random_index(10**9, "number").cast("string"), 1, random_index(9, "digits") + 1
    )
    numeric_suffix = when(random_index(4, "numbered") == 0, digits)
    phrase = concat_ws(" ", parts, numeric_suffix)
    camel = concat(left(phrase, lit(1)), substr(initcap(phrase), lit(2)))
    styles = [
        (phrase, "_"),
        (phrase, "-"),
        (phrase, "/"),
        (upper(phrase), "_"),
        (initcap(phrase), ""),
        (camel, ""),
    ]
    styled = array(
        *(replace(cased, lit(" "), lit(separator)) for cased, separator in styles)
    )
    filler = repeat(
        substring(lit(FILLERS), random_index(len(FILLERS), "filler") + 1, 1), 24
    )
    negative = when(random_index(50, "is filler") == 0, filler).otherwise(
        styled[random_index(len(styles), "style")]
    )
    identifiers_df = ids_df.select(negative, lit(False))

    hashed_df = docs.select(xxhash64("doc_id").alias("lot"), clean_text().alias("text"))
    sampled_df = hashed_df.join(
        broadcast(hashed_df.select("lot").orderBy("lot").limit(max_documents)),
        "lot",
        "left_semi",
    )
    word_pattern = r"(?<![\w+/])(?:[A-Za-z][a-z]+|[0-9]+)(?![\w+/])"
    words_df = sampled_df.select(
        explode(regexp_extract_all("text", lit(word_pattern), 0)).alias("word")
    ).distinct()
    # Uppercase some of the words, since they also appear in headings and all-caps text.
    cased = when(pmod(xxhash64("word"), lit(4)) == 0, upper("word")).otherwise(
        col("word")
    )
    return keys_df.union(identifiers_df).union(words_df.select(cased, lit(False)))

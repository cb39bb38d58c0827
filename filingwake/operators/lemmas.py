"""Noun lemmatization using a lexicon that is either supplied or learned from the corpus vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# Maps each regular English plural suffix to its singular suffix.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}


def build_lemma_table(lexicon: DataFrame) -> DataFrame:
    """Build a (word, lemma) lookup table of the words that differ from their lemma.

    A word's lemma is the shortest noun it is a form of, with ties broken alphabetically. A word listed as
    an irregular form is not also treated as a regular plural. Generating each noun's inflections, rather
    than lemmatizing every word in the corpus, keeps the table size bounded by the lexicon.
    """
    plurals = ", ".join(
        f"if(endswith(noun, '{singular}'), left(noun, length(noun) - {len(singular)}) || '{plural}', NULL)"
        for plural, singular in PLURAL_ENDINGS.items()
    )
    forms = lexicon.selectExpr(
        "noun", f"posexplode(array(irregular_form, noun, {plurals})) AS (form, word)"
    )
    is_irregular = "form = 0"
    is_regular = "form > 1"
    candidate = "struct(length(noun), noun)"
    best = f"if(bool_or({is_irregular}), min({candidate}) FILTER (WHERE NOT {is_regular}), min({candidate}))"
    return (
        forms.where("word IS NOT NULL")
        .groupBy("word")
        .agg(expr(f"{best}.noun AS lemma"))
        .where("lemma != word")
    )


def learn_lexicon(vocabulary: DataFrame, min_documents: int = 1) -> DataFrame:
    """Learn a lexicon of singular nouns from a table of each distinct `word` and its `documents` count.

    A word is treated as a noun if it appears in at least `min_documents` and also has a regular plural in the
    vocabulary. Other words wouldn't affect any lemma, so the lexicon stays much smaller than the vocabulary.
    It contains no irregular forms.
    """
    singulars = ", ".join(
        f"if(endswith(word, '{plural}'), left(word, length(word) - {len(plural)}) || '{singular}', NULL)"
        for plural, singular in PLURAL_ENDINGS.items()
    )
    candidates = vocabulary.selectExpr(
        f"explode(array_compact(array({singulars}))) AS word"
    )
    nouns = vocabulary.where(col("documents") >= min_documents).join(
        candidates.hint("merge"), "word", "left_semi"
    )
    return nouns.selectExpr("word AS noun", "string(NULL) AS irregular_form")


def build_word_replacements(
    stop_words: DataFrame, lexicon: DataFrame | None = None
) -> DataFrame:
    """Map each `word` changed by cleaning to its `token`: null for a stop word, otherwise its lemma.

    The result may contain duplicate rows.
    """
    stop_word_replacements = stop_words.selectExpr("word", "string(NULL) AS token")
    if lexicon is None:
        return stop_word_replacements
    return stop_word_replacements.union(
        build_lemma_table(lexicon).join(stop_words, "word", "left_anti")
    )

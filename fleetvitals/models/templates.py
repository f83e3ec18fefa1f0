"""Log template mining for free-text error messages.

1. Quoted text and words containing digits are masked to produce a message's *pattern*. Later steps
   use distinct patterns only, so a burst of repeated errors neither slows nor biases them.
2. A word's support is the number of equal-length patterns that have it at the same position. A
   template's constant words appear in all its patterns and its parameters in few, so a word whose
   support is far below its pattern's median is excluded from that pattern's signature.
3. Patterns with the same signature form a template, which keeps the words common to all of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, median

from fleetvitals.functions.text import digest, replace_all
from fleetvitals.operators.feeds import ERROR_FEEDS
from fleetvitals.operators.fields import select_distinct_events
from fleetvitals.operators.joins import join_skewed
from fleetvitals.storage.workspace import materialize

WILDCARD = "<*>"

_MASKS = (
    (r'"[^"\n]*+"', f'"{WILDCARD}"'),
    (r"(?U)(?<!\w)'(?:[^'\n]++|'')*+'", f"'{WILDCARD}'"),
    (r"(?U)(?<![\w.:/\\-])(?=[\w.:/\\-]*\d)[\w.:/\\-]*\w", WILDCARD),
    (r"\s+", " "),
)


def error_message_templates(raw_events: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return each error with its template and that template's error count and first-seen time.

    ``is_first_of_kind`` flags a template's earliest occurrences across the fleet. Errors without a
    message share the empty template.
    """
    pattern_sql = replace_all("coalesce(message, '')", _MASKS)
    errors_df = materialize(
        select_distinct_events(
            raw_events, ERROR_FEEDS, "error_number", "severity", "message"
        )
        .selectExpr("* EXCEPT (event_digest)", f"{pattern_sql} AS pattern")
        .selectExpr("*", f"{digest('pattern')} AS pattern_id")
    )
    patterns_df = errors_df.groupBy("pattern_id", "pattern").agg(
        count("*").alias("errors"), F.min("event_ts").alias("first_seen")
    )
    patterns_df = materialize(
        patterns_df.join(learn_templates(patterns_df, min_variants), "pattern_id")
    )
    template_stats_df = patterns_df.groupBy("template_id").agg(
        F.sum("errors").alias("template_errors"),
        F.min("first_seen").alias("template_first_seen"),
    )
    lookup_df = patterns_df.select("pattern_id", "template_id", "template")
    lookup_df = join_skewed(lookup_df, template_stats_df, ["template_id"])
    return join_skewed(errors_df, lookup_df, ["pattern_id"]).selectExpr(
        "* EXCEPT (pattern_id, pattern)",
        "event_ts = template_first_seen AS is_first_of_kind",
    )


def learn_templates(patterns_df: DataFrame, min_variants: int) -> DataFrame:
    """Map patterns to templates. A position with ``min_variants`` distinct words is a parameter."""
    words_df = patterns_df.selectExpr(
        "pattern_id", "split(pattern, ' ') AS words"
    ).selectExpr(
        "pattern_id", "size(words) AS length", "posexplode(words) AS (place, word)"
    )
    word_key = ["length", "place", "word"]
    constants_sql = (
        f"transform(words, w -> IF(w.support * {min_variants} > usual, w.word, ''))"
    )
    signature_sql = digest(f"array_join({constants_sql}, ' ')")
    signatures_df = (
        join_skewed(
            words_df,
            words_df.groupBy(*word_key).agg(count("*").alias("support")),
            word_key,
        )
        .groupBy("pattern_id")
        .agg(
            expr("sort_array(collect_list(struct(place, word, support))) AS words"),
            median("support").alias("usual"),
        )
        .selectExpr("pattern_id", "words", f"{signature_sql} AS signature")
    )
    templates_df = (
        signatures_df.selectExpr("signature", "inline(words)")
        .groupBy("signature", "place")
        .agg(expr(f"IF(min(word) = max(word), min(word), '{WILDCARD}') AS word"))
        .groupBy("signature")
        .agg(expr("sort_array(collect_list(struct(place, word))).word AS words"))
        .selectExpr("signature", "array_join(words, ' ') AS template")
    )
    return join_skewed(signatures_df, templates_df, ["signature"]).selectExpr(
        "pattern_id", "xxhash64(template) AS template_id", "template"
    )

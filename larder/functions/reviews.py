"""Review text analysis: the default phrase lexicon and the answer fields.

The classifier's answer is a JSON object with a sentiment (positive, neutral
or negative) and, for each issue type, a boolean flag and a short reason that
is empty when the flag is false.  The default classifier below judges the
text only (never the rating) with case-insensitive phrase patterns evaluated
by the JVM regex engine, so it runs inside whole-stage codegen.  Patterns use
no look-around, so they mean the same in Java and RE2 dialects.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

from larder.functions.parsing import starts_json

# Issue types and sentiment labels of a review answer.
ISSUES = ["delivery", "food_quality", "pricing", "portion_size"]
SENTIMENTS = ["positive", "neutral", "negative"]

# Phrases that report a problem, per issue type.
ISSUE_PATTERNS = {
    "delivery": (
        r"\b(arrived late|minutes late|hours? late|was late|came late|delayed|delay|took forever|"
        r"took (over )?an hour|over an hour|took too long|"
        r"took ages|waited|still waiting|never arrived|never came|wrong address|wrong order|"
        r"missing items?|spilled|spilt|leaked|rude (rider|driver|courier)|late delivery)\b"
    ),
    "food_quality": (
        r"\b(undercooked|under cooked|overcooked|burnt|burned|bland|dry|stale|soggy|salty|"
        r"greasy|oily|tasteless|raw|arrived cold|was cold|were cold|lukewarm|not fresh|"
        r"inedible|rubbery|chewy|off taste|food poisoning|hair in)\b"
    ),
    "pricing": (
        r"\b(overpriced|over priced|over-priced|too expensive|expensive|pricey|rip ?off|rip-off|"
        r"not worth (it|the money|the price)|for the price|prices? (went up|have gone up|increased)|"
        r"charged (extra|twice|more)|poor value)\b"
    ),
    "portion_size": (
        r"\b(tiny|small portions?|portions? (was|were|are|is) (small|tiny|smaller)|small servings?|"
        r"half of what|half the size|not enough food|skimpy|smaller than (before|usual|last time)|"
        r"barely (any|enough)|stingy)\b"
    ),
}

# Cues of overall tone, words first and then symbols (which have no word boundaries);
# issue matches also count as negative cues.
POSITIVE_PATTERN = (
    r"\b(loved|love|great|best|excellent|amazing|delicious|perfect|perfectly|fantastic|"
    r"wonderful|tasty|friendly|quick|fast|fresh|generous|fair prices?|good value|"
    r"will (definitely )?order again|highly recommend|recommend it|superb|lovely|"
    r"delicioso|muy bueno|très bon|tres bon|lecker|buonissimo|10/10)\b|😋|👍|😍|★★★★|❤"
)
NEGATIVE_PATTERN = (
    r"\b(would not recommend|wouldn't recommend|not recommend|terrible|awful|worst|horrible|"
    r"disappointing|disappointed|disgusting|never again|not the standard|not good|bad|poor|"
    r"complaint|unacceptable|refund|malo|schlecht|mauvais)\b|😡|👎|🤢|😠"
)

ANALYSIS_SCHEMA = T.StructType(
    [T.StructField("sentiment", T.StringType())]
    + [f for issue in ISSUES for f in (
        T.StructField(f"issue_{issue}", T.StringType()),
        T.StructField(f"issue_{issue}_reason", T.StringType()),
    )]
)

REVIEW_INSTRUCTION = (
    "You review customer feedback for a restaurant chain. Read the review below and reply with "
    "one JSON object and nothing else, with these keys: \"sentiment\" (one of positive, neutral, "
    "negative); for each of delivery, food_quality, pricing and portion_size, \"issue_<name>\" "
    "(true or false) and \"issue_<name>_reason\" (a short reason when the issue is true, else an "
    "empty string). Judge the text only. Review: "
)


def review_prompt(text) -> Column:
    """The instruction followed by the review text; NULL text gives NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.concat(F.lit(REVIEW_INSTRUCTION), text)


def lexicon_matches(text) -> Column:
    """Per pattern: match count and first matched phrase, over lower-cased, space-normalised text.

    Returned as one struct so a caller can evaluate it once per row (see
    ``larder.plans.bronze.parse_once``) and derive the answer from it.
    """
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.lower(F.regexp_replace(text, r"\s+", " "))
    fields = [F.regexp_count(lowered, F.lit(POSITIVE_PATTERN)).alias("positive"),
              F.regexp_count(lowered, F.lit(NEGATIVE_PATTERN)).alias("negative")]
    for issue in ISSUES:
        fields += [F.regexp_count(lowered, F.lit(ISSUE_PATTERNS[issue])).alias(f"{issue}_hits"),
                   F.regexp_extract(lowered, ISSUE_PATTERNS[issue], 0).alias(f"{issue}_phrase")]
    return F.struct(*fields)


def lexicon_answer(matches) -> Column:
    """The JSON answer built from ``lexicon_matches``; NULL when the matches are NULL."""
    m = F.col(matches) if isinstance(matches, str) else matches
    fields = []
    issue_hits = F.lit(0)
    for issue in ISSUES:
        hits = m[f"{issue}_hits"]
        issue_hits = issue_hits + hits
        reason = F.when(hits > 0, F.concat(F.lit('mentions "'), m[f"{issue}_phrase"], F.lit('"'))).otherwise("")
        fields += [(hits > 0).alias(f"issue_{issue}"), reason.alias(f"issue_{issue}_reason")]
    score = m["positive"] - m["negative"] - issue_hits
    sentiment = F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    return F.when(m.isNotNull(), F.to_json(F.struct(sentiment.alias("sentiment"), *fields)))


def analysis_fields(analysis_json) -> list[Column]:
    """The nine answer fields read from the JSON text; flags as boolean, other values NULL.

    Text that is not a JSON object (for example an answer wrapped in a code
    fence) yields NULL in every field.
    """
    a = F.col(analysis_json) if isinstance(analysis_json, str) else analysis_json
    parsed = F.from_json(F.when(starts_json(a, "{"), a), ANALYSIS_SCHEMA)
    out = [parsed["sentiment"].alias("sentiment")]
    for issue in ISSUES:
        flag = F.lower(parsed[f"issue_{issue}"])
        out += [
            F.when(flag == "true", True).when(flag == "false", False).alias(f"issue_{issue}"),
            parsed[f"issue_{issue}_reason"].alias(f"issue_{issue}_reason"),
        ]
    return out

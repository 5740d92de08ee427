"""English text analyzers: stop words and stemmers built from regex rules that run in the JVM.

During stemming, ``Y`` represents a consonant y and ``#`` marks the position of the suffix being
processed by the current step.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.text import words

RewriteRule = tuple[str, str]

_V = "[aeiouy]"
_C = "[^aeiouy#]"
_MARK_CONSONANT_Y = (f"(^|{_V})y", "$1Y")
_REMOVE_MARKER = ("#", "")


@dataclass(frozen=True)
class Analyzer:
    """Converts text to search terms. Only words that match ``stemmable`` are stemmed."""

    name: str
    stop_words: str
    stemmable: str
    rewrites: Sequence[RewriteRule]

    def content_words(self, text: Column | str) -> Column:
        """Return the distinct words in the text, excluding stop words."""
        return F.array_except(words(text), words(F.lit(self.stop_words)))

    def running_words(self, text: Column | str) -> Column:
        """Tokenize the text and remove stop words, preserving order and duplicates."""
        return F.filter(words(text), lambda word: ~word.isin(self.stop_words.split()))

    def stem(self, word: Column) -> Column:
        """Return the stem of a lowercase word."""
        stem = word
        for pattern, replacement in self.rewrites:
            stem = F.regexp_replace(stem, pattern, replacement)
        return F.when(
            word.rlike(self.stemmable), F.translate(stem, "Y#!", "y")
        ).otherwise(word)

    def terms(self, text: Column | str) -> Column:
        """Return the distinct search terms in the text, or null for null input."""
        return F.array_distinct(
            F.transform(self.content_words(text), lambda w: self.stem(w))
        )


# Step 1 of Porter, "An algorithm for suffix stripping" (1980): plurals, -ed, -ing and final y.
INFLECTIONS = Analyzer(
    name="inflections",
    stop_words="a an and are as at be by can for from in is it of on or s that the their this to"
    " with",
    stemmable="^[a-z]{3,}+$(?<=s|ed|ing|y)",
    rewrites=(
        _MARK_CONSONANT_Y,
        ("(?:(ss|i)es|([^s])s)$", "$1$2"),
        (f"^({_C}*+{_V}++{_C}.*ee)d$", "$1"),
        (f"^({_C}*+{_V}.*)(?:(?<!e)ed|ing)$", "$1#"),
        (f"(at|bl|iz|^{_C}++{_V}[^aeiouywxY#])#", "$1e"),
        (r"(?:([^aeiouylsz])\1|(y)Y)#", "$1$2"),
        (f"^({_C}*+{_V}.*)[yY]#?$", "$1i"),
    ),
)

# Patterns for the text before regions R1 and R2, and for a word ending in a short syllable.
_R1_PREFIX = f"(?>gener|commun|arsen|{_C}*{_V}+{_C})"
_R2_PREFIX = f"{_R1_PREFIX}(?>{_C}*{_V}+{_C})"
_SHORT_ENDING = f"(?:{_V}{_C}|.*{_C}{_V}[^aeiouywxY#])"

# Suffixes that match only when preceded by one of the given letters.
_REQUIRED_PRECEDING_CHARS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def _build_suffix_rules(
    replacements: Mapping[str, str], region_prefix: str
) -> list[RewriteRule]:
    """Build rules that replace the longest matching suffix if it lies in the given region."""
    suffixes = (
        (
            f"(?<=[{_REQUIRED_PRECEDING_CHARS[suffix]}]){suffix}"
            if suffix in _REQUIRED_PRECEDING_CHARS
            else suffix
        )
        for suffix in "|".join(replacements).split("|")
    )
    return [
        (f"({'|'.join(suffixes)})$", "#$1"),
        (f"^(?!{region_prefix}.*#)(.*)#", "$1"),
        *((f"#(?:{old})$", new) for old, new in replacements.items()),
    ]


# Whole words with irregular stems. A trailing "!" prevents later rules from matching.
_IRREGULAR_FORMS = (
    ("^skis$", "ski!"),
    ("^skies$", "sky!"),
    ("^([dlt])ying$", "$1ie!"),
    ("^(idl|gentl|singl)y$", "$1!"),
    ("^(ugl|earl|onl)y$", "$1i!"),
    ("^(sky|news|howe|atlas|cosmos|bias|andes)$", "$1!"),
    ("^(inning|outing|canning|herring|earring|proceed|exceed|succeed)s?$", "$1!"),
)

_DOUBLE_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer|ization": "ize",
    "ational|ation|ator": "ate",
    "alism|aliti|alli": "al",
    "fulness|fulli": "ful",
    "ousli|ousness": "ous",
    "iveness|iviti": "ive",
    "biliti|bli": "ble",
    "ogi": "og",
    "lessli": "less",
    "li": "",
}

_DERIVATIONAL_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate|iciti|ical": "ic",
    "ful|ness": "",
    "ative": "@",
}

_FINAL_SUFFIXES = {
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|ion": "",
}

# The Snowball (Porter2) English stemmer and its stop words, as used by SQL full-text search.
# It also maps derived forms, such as "optimize" and "optimization", to the same stem.
ENGLISH = Analyzer(
    name="english",
    stop_words="""
        i me my myself we our ours ourselves you your yours yourself yourselves he him his himself
        she her hers herself it its itself they them their theirs themselves what which who whom
        this that these those am is are was were be been being have has had having do does did
        doing a an the and but if or because as until while of at by for with about against
        between into through during before after above below to from up down in out on off over
        under again further then once here there when where why how all any both each few more
        most other some such no nor not only own same so than too very s t can will just don
        should now
    """,
    stemmable=r"^\p{L}{3,}+$",
    rewrites=(
        *_IRREGULAR_FORMS,
        _MARK_CONSONANT_Y,
        (
            f"(ss)es$|(?<=..)(i)e[ds]$|(ie)[ds]$|^({_C}*+{_V}.*[^us])(?<!sse|ie)s$",
            "$1$2$3$4",
        ),
        (f"^({_C}*+{_V}.*)(?:(?<!e)ed|ing)(?:ly)?$", "$1#"),
        (f"^({_R1_PREFIX}.*ee)d(?:ly)?$", "$1"),
        (f"(at|bl|iz|^(?={_R1_PREFIX}#){_SHORT_ENDING})#", "$1e"),
        (r"([bdfgmnprt])\1#", "$1"),
        _REMOVE_MARKER,
        (f"(?<=.{_C})[yY]$", "i"),
        *_build_suffix_rules(_DOUBLE_SUFFIXES, _R1_PREFIX),
        *_build_suffix_rules(_DERIVATIONAL_SUFFIXES, _R1_PREFIX),
        # Remove "ative" (placeholder "@") only if it is also in R2.
        (f"^({_R2_PREFIX}.*)@", "$1"),
        ("@", "ative"),
        *_build_suffix_rules(_FINAL_SUFFIXES, _R2_PREFIX),
        (
            f"^({_R2_PREFIX}.*)(?:e|(?<=l)l)$|^(?!{_SHORT_ENDING}e$)({_R1_PREFIX}.*)e$",
            "$1$2",
        ),
    ),
)

ANALYZERS = {analyzer.name: analyzer for analyzer in (INFLECTIONS, ENGLISH)}

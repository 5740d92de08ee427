"""Step-by-step Porter and Snowball stemmers, used as references for testing the rewrite rules."""

VOWELS = "aeiouy"


def shape(word):
    """Return the word's consonant (c) / vowel (v) pattern; y is a vowel only after a consonant."""
    pattern = ""
    for letter in word:
        is_vowel = letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
        pattern += "v" if is_vowel else "c"
    return pattern


def porter_step_one(word):
    if len(word) < 3 or not (word.isascii() and word.isalpha()):
        return word
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]
    stem = word.removesuffix("ed") if word.endswith("ed") else word.removesuffix("ing")
    if word.endswith("eed"):
        word = word[:-1] if "vc" in shape(word[:-3]) else word
    elif stem != word and "v" in shape(stem):
        word, pattern = stem, shape(stem)
        if word.endswith(("at", "bl", "iz")):
            word += "e"
        elif word[-2:] == word[-1] * 2 and pattern.endswith("c"):
            word = word if word[-1] in "lsz" else word[:-1]
        elif (
            pattern.count("vc") == 1
            and pattern.endswith("cvc")
            and word[-1] not in "wxy"
        ):
            word += "e"
    return word[:-1] + "i" if word.endswith("y") and "v" in shape(word[:-1]) else word


def _parse_mapping(text):
    return dict(pair.split(">") for pair in text.split())


_EXCEPTION_STEMS = _parse_mapping(
    """skis>ski skies>sky dying>die lying>lie tying>tie idly>idl gently>gentl ugly>ugli early>earli
    only>onli singly>singl sky>sky news>news howe>howe atlas>atlas cosmos>cosmos bias>bias
    andes>andes"""
)
_INVARIANT_AFTER_STEP_1A = (
    "inning outing canning herring earring proceed exceed succeed".split()
)
_STEP_2 = _parse_mapping(
    """tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize ational>ate
    ation>ate ator>ate alism>al aliti>al alli>al fulness>ful ousli>ous ousness>ous iveness>ive
    iviti>ive biliti>ble bli>ble ogi>og fulli>ful lessli>less li>"""
)
_STEP_3 = _parse_mapping(
    "tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful> ness> ative>"
)
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_REQUIRED_PRECEDING_CHARS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def _split_longest_suffix(word, suffixes):
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word[: len(word) - len(suffix)], suffix


def _ends_with_short_syllable(word):
    pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return pattern == "vc" or (pattern.endswith("cvc") and word[-1] not in "wxY")


def snowball_english(word):
    if len(word) < 3 or not word.isalpha() or word in _EXCEPTION_STEMS:
        return _EXCEPTION_STEMS.get(word, word)
    pattern = shape(word) + "|vc" * 2
    prefix_lengths = [
        len(prefix)
        for prefix in ("gener", "commun", "arsen")
        if word.startswith(prefix)
    ]
    r1 = prefix_lengths[0] if prefix_lengths else pattern.index("vc") + 2
    r2 = pattern.index("vc", r1) + 2
    word = "".join(
        "Y" if pair == ("y", "c") else pair[0] for pair in zip(word, pattern)
    )

    stem, suffix = _split_longest_suffix(word, ("sses", "ied", "ies", "s", "us", "ss"))
    if suffix == "sses":
        word = stem + "ss"
    elif suffix in ("ied", "ies"):
        word = stem + ("i" if len(stem) > 1 else "ie")
    elif suffix == "s" and set(stem[:-1]) & set(VOWELS):
        word = stem
    if word in _INVARIANT_AFTER_STEP_1A:
        return word

    stem, suffix = _split_longest_suffix(
        word, ("eed", "eedly", "ed", "edly", "ing", "ingly")
    )
    if suffix.startswith("eed"):
        word = stem + "ee" if len(stem) >= r1 else word
    elif suffix and set(stem) & set(VOWELS):
        word = stem
        if word.endswith(("at", "bl", "iz")) or (
            len(word) == r1 and _ends_with_short_syllable(word)
        ):
            word += "e"
        elif word.endswith(tuple(letter * 2 for letter in "bdfgmnprt")):
            word = word[:-1]
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    for replacements, region_start in ((_STEP_2, r1), (_STEP_3, r1), (_STEP_4, r2)):
        stem, suffix = _split_longest_suffix(word, replacements)
        in_region = suffix and len(stem) >= (r2 if suffix == "ative" else region_start)
        if in_region and stem[-1] in _REQUIRED_PRECEDING_CHARS.get(suffix, stem):
            word = stem + replacements[suffix]

    stem = word[:-1]
    can_drop_e = len(stem) >= r2 or (
        len(stem) >= r1 and not _ends_with_short_syllable(stem)
    )
    if (word.endswith("e") and can_drop_e) or (word.endswith("ll") and len(stem) >= r2):
        word = stem
    return word.replace("Y", "y")

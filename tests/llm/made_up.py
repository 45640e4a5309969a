"""Texts of invented words for tests of models that learn from text."""

import random

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "ein", "heit", "zu"], "cc": ["ñe", "ción", "que", "os", "ado"]}


def word(rng, lang):
    return "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3)))


def text(rng, lang, words=60):
    return " ".join(word(rng, lang) for _ in range(words)).capitalize() + "."


def languages(n=240, seed=1):
    rng = random.Random(seed)
    return [(i, text(rng, lang), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=n))]

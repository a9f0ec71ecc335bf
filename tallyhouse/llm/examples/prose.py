"""Filler text for the examples."""

from random import Random

WORDS = (
    "the of and a to in is was for with that on as by it from at or we they this but not have were all when there "
    "river market garden window letter morning evening village harbour teacher journey kitchen winter summer music "
    "walked opened found carried wrote asked brought showed quiet early little green several often again between "
    "der die und nicht eine les des une avec dans los para como pero"
).split()


def generate_filler_text(rng: Random, min_words: int, max_words: int) -> str:
    """Return between `min_words` and `max_words` (inclusive) random words, joined by spaces."""
    return " ".join(rng.choices(WORDS, k=rng.randint(min_words, max_words)))

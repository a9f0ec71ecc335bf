"""Synthetic URLs of blocked and benign sites, using reserved example domains."""

from random import Random

# Names of gambling, drug, adult, advertising, spam, piracy and phishing sites.
_BLOCKED_TERMS = (
    "casino jackpot roulette poker-bonus free-spins free-bets sports-bets win-cash "
    "viagra cheap-pills diet-pills rx-discount "
    "porn xxx adult-x adult-cams adult-dating escort-girls "
    "adserver popunder ads-track ads-click click-track "
    "spam link-farm content-farm seo-backlinks "
    "warez keygen torrent-crack "
    "login-verify account-unlock crypto-giveaway payday-loans"
).split()

# Benign site names. Many share a word with a blocked term, so the model does not block on that word alone.
_BENIGN_TERMS = (
    "news weather recipes library museum university forum wiki travel garden science history city-council "
    "free-software cheap-flights adult-education track-club farm-shop win-support sports-club diet-advice "
    "cash-accounting bonus-tracks click-studio link-library content-design ads-research crypto-research "
    "account-help login-docs student-loans girls-school carbon-dating web-cams poker-history x-ray discount-books"
).split()

_SUBDOMAINS = ("", "", "www.", "www.", "m.", "blog.", "shop.")
_DOMAIN_SUFFIXES = ("example.com", "example.net", "example.org", "example", "test")
_PATH_SEGMENTS = (
    "en",
    "de",
    "fr",
    "es",
    "about",
    "news",
    "page",
    "article",
    "index",
    "category",
    "2024",
)


def generate_labelled_urls(count: int = 6000, seed: int = 0) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs, about a third of which are blocked."""
    rng, examples = Random(seed), []
    for _ in range(count):
        is_blocked = rng.random() < 1 / 3
        site_name = rng.choice(_BLOCKED_TERMS if is_blocked else _BENIGN_TERMS)
        host = f"{rng.choice(_SUBDOMAINS)}{site_name}.{rng.choice(_DOMAIN_SUFFIXES)}"
        path = "/".join(
            [
                *rng.choices(_PATH_SEGMENTS, k=rng.randint(0, 2)),
                str(rng.randrange(10_000)),
            ]
        )
        examples.append(
            (f"https://{host}/{path}{rng.choice(['', '/', '.html'])}", is_blocked)
        )
    return examples

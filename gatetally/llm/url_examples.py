"""A small labelled dataset of synthetic URLs for training the URL filter until reviewed data is available."""

from __future__ import annotations

import itertools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Site names typical of gambling, pill shops, ad trackers, adult content, scams, spam and piracy.
_BLOCKED_SITE_NAMES = """
    casino-royal best-casino live-casino-bonus win-jackpot spin-and-win slots-free poker-cash
    sport-bets bets-online top-bets
    cheap-meds diet-pills pills-online buy-pills-cheap viagra-discount pharmacy-no-rx steroids-shop
    ads-server popup-ads banner-ads click-track track-pixel adtracker affiliate-clicks
    xxx-videos porn-tube free-porn adult-cams sex-dating escort-girls
    free-prize claim-bonus fast-cash-loans payday-loans crypto-doubler verify-account-login cheap-replica
    seo-spam spam-mailer link-farm content-farm buy-backlinks
    warez-crack keygen-serial torrent-free pirate-streams
""".split()

# Site names typical of news, reference, education, software, public services and hobbies.
_ALLOWED_SITE_NAMES = """
    news daily-herald the-morning-post weather-report world-journal local-times radio-station press-review northern-star
    wiki encyclopedia dictionary open-library archive atlas history-notes thesaurus questions-answers
    university school-lessons mathematics physics-lab research-papers learning-center science-museum education
    docs developer-guide open-source forum engineering-blog support manuals release-notes
    city-council health-service statistics-office parliament transport-authority charity-foundation heritage nation
    recipes garden-tips travel-diary theatre hiking-trails photography book-reviews knitting orchestra birdwatching
    meier-und-sohn atelier-lumiere casa-verde anna-writes oakridge stonehill riverside other-things
""".split()

# Both classes cycle through the same reserved domains and generic paths, so these do not leak the label.
_PREFIXES = ("", "www.", "m.", "blog.", "")
_DOMAINS = ("example.com", "example.org", "example.net")
_PATHS = (
    "/",
    "/en/{id}",
    "/{name}/index.html",
    "/de/{id}/",
    "/page/{id}.html",
    "/fr/{name}",
    "/es/{id}",
)


def example_urls(spark: SparkSession) -> DataFrame:
    """Return a DataFrame of ``url`` and ``blocked`` with three rows per site name."""
    sites = [
        (name, blocked)
        for names, blocked in (
            (_BLOCKED_SITE_NAMES, True),
            (_ALLOWED_SITE_NAMES, False),
        )
        for name in names
    ]
    url_parts = zip(
        itertools.product(sites, _DOMAINS),
        itertools.cycle(_PREFIXES),
        itertools.cycle(_PATHS),
    )
    rows = [
        {
            "url": f"https://{prefix}{name}.{domain}{path.format(name=name, id=index * 7919 % 10_000)}",
            "blocked": blocked,
        }
        for index, (((name, blocked), domain), prefix, path) in enumerate(url_parts)
    ]
    rows_array = F.from_json(
        F.lit(json.dumps(rows)), "array<struct<url: string, blocked: boolean>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))

"""Business constants, spelled exactly as they appear in the source feeds. Comparisons are case-sensitive."""

# Tracked event types: an ad impression, a page view and a video player embed.
SERVED = "served"
PAGE_VIEW = "pageView"
VIDEO_EMBED = "videoEmbed"
EVENT_TYPES = (SERVED, PAGE_VIEW, VIDEO_EMBED)

# `event` values for ledger rows loaded from a daily feed.
SSP_EXTERNAL = "ssp_external"
SYNDICATION = "syndication"

# Networks not covered by demand partner reports: the ad server and the in-house supply-side platform.
GAM = "GAM"
HOUSE_SSP = "HouseSSP"

# Site types in the SSP report. Owned inventory is also tracked as events; external inventory is not.
OWN_SITE_TYPES = ("own_site", "own_player")
EXTERNAL_SITE_TYPES = ("external", "ext_player")

# Ad formats. "banner" in events corresponds to "display" in the SSP report.
BANNER = "banner"
DISPLAY = "display"
VIDEO = "video"

# The deal type of campaigns sold without an auction.
DIRECT = "direct"

"""Vocabularies, schemas and thresholds of the music-catalogue / awards warehouse.

Every list here is data, not logic: the operators take them as parameters, and
this module is the preset for the music domain.  Values that must agree with the
source system's published behaviour are written out in their natural order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Match keys of credits that name no real entity (placeholder credits).
PLACEHOLDER_KEYS: tuple[str, ...] = (
    "various artists",
    "original cast",
    "original broadway cast",
    "soundtrack",
    "various",
    "cast",
    "unknown",
    "traditional",
    "anonymous",
)

# Characters stripped from both ends of a display key / display name.
VARIOUS_ARTISTS = "various artists"
QUOTE_CHARS = "\"'`."

# Trailing role words removed from contributor segments (singular and plural).
ROLE_WORDS: tuple[str, ...] = (
    "songwriter", "composer", "producer", "arranger", "engineer", "conductor",
    "musician", "performer", "vocalist", "artist", "writer", "lyricist",
    "remixer", "mixer",
)

# Match keys that never count as the performing artist of a workers text.
GENERIC_CREDITS: tuple[str, ...] = (
    "various artists", "original cast", "orchestra", "ensemble", "unknown",
    "none", "n a", "na", "tbd",
)
# One-letter markers that are not artist names either.
GENERIC_MARKERS: tuple[str, ...] = ("a", "b", "c", "d", "e", "p", "s", "m", "r", "l", "v", "i")

# Category words that make the nominee itself the artist (case-insensitive).
NOMINEE_CATEGORY_PATTERN = r"artist|producer|songwriter|composer|arranger|engineer|conductor"

# Song-type categories for the title-confirmation rate (case-insensitive).
SONG_TYPE_CATEGORY_PATTERN = r"\bsong\b|\bsingle\b|\btrack\b|^record of the year$"

# Craft words in the raw category that make a link tier C (case-insensitive).
TIER_C_CATEGORY_PATTERN = (
    r"notes|liner|historical|engineer|package|mastering|arrang|producer of the year|art direction"
)

# Award category families: first case-insensitive substring hit wins.  The
# primary rules are tried before the extension rules.
CATEGORY_FAMILY_RULES: tuple[tuple[str, str], ...] = (
    ("Classical", r"classical|opera|orchestra|chamber|choral|conductor|composition"),
    ("Jazz", r"jazz"),
    ("Country & Folk", r"country|bluegrass|folk|americana"),
    ("Latin", r"latin|tejano|mexican|tropical|banda"),
    ("R&B & Rap", r"r&b|rap|urban|soul"),
    ("Rock & Metal", r"rock|metal|alternative|hard"),
    ("General Field", r"record of the year|album of the year|song of the year|new artist"),
    ("Pop", r"pop"),
    ("Gospel & Christian", r"gospel|christian"),
    ("Dance & Electronic", r"dance|electronic|remix"),
    ("Reggae & World", r"reggae|world|polka|zydeco|hawaiian|native"),
    ("Production & Technical",
     r"engineer|producer|package|notes|liner|art direction|surround|mastering|historical|arrang"),
    ("Visual Media & Theater", r"musical|soundtrack|motion picture|television|visual media|film"),
    ("Spoken & Comedy", r"spoken|comedy|children"),
)
CATEGORY_FAMILY_EXTENSION_RULES: tuple[tuple[str, str], ...] = (
    ("Classical", r"arrangement|instrumental|ensemble|soloist|new age|a cappella|accompaniment"),
    ("R&B & Rap", r"rhythm\s*&\s*blues"),
    ("Jazz", r"blues"),
    ("Country & Folk", r"american roots|regional roots|roots|ethnic|traditional"),
    ("Latin", r"salsa|merengue|norte"),
    ("Pop", r"vocal|contemporary|top 40|voices|chorus|dancing"),
    ("Gospel & Christian", r"sacred|inspirational"),
    ("Dance & Electronic", r"disco"),
    ("Production & Technical", r"historical|reissue|album cover|immersive"),
    ("Visual Media & Theater", r"music video|video|cast|broadway|show album|score|sound track"),
)
CATEGORY_FAMILIES: tuple[str, ...] = tuple(name for name, _ in CATEGORY_FAMILY_RULES)

PRODUCER_CLASSICAL = "Producer Of The Year, Classical"
PRODUCER_NON_CLASSICAL = "Producer Of The Year, Non-Classical"

# Catalogue genre -> genre family dictionary (114 genres, 12 families).
GENRE_GROUPS: dict[str, tuple[str, ...]] = {
    "Rock": (
        "alt-rock", "alternative", "emo", "grunge", "guitar", "hard-rock", "indie",
        "j-rock", "psych-rock", "punk", "punk-rock", "rock", "rock-n-roll",
        "rockabilly", "goth", "industrial",
    ),
    "Metal": (
        "black-metal", "death-metal", "grindcore", "hardcore", "heavy-metal",
        "metal", "metalcore",
    ),
    "Pop": (
        "pop", "indie-pop", "power-pop", "synth-pop", "pop-film", "k-pop", "j-pop",
        "j-idol", "cantopop", "mandopop", "happy", "j-dance",
    ),
    "Hip-Hop & R&B": ("hip-hop", "r-n-b", "trip-hop"),
    "Electronic": (
        "breakbeat", "chicago-house", "club", "dance", "deep-house", "detroit-techno",
        "drum-and-bass", "dubstep", "edm", "electro", "electronic", "garage",
        "hardstyle", "house", "idm", "minimal-techno", "progressive-house", "techno",
        "trance",
    ),
    "Latin": (
        "latin", "latino", "reggaeton", "salsa", "tango", "spanish", "forro",
        "pagode", "samba", "sertanejo", "mpb", "brazil",
    ),
    "Jazz Blues Soul": ("jazz", "blues", "soul", "funk", "gospel", "groove", "disco"),
    "Country & Folk": (
        "country", "bluegrass", "folk", "honky-tonk", "singer-songwriter",
        "songwriter", "acoustic",
    ),
    "Classical & Instrumental": (
        "classical", "opera", "piano", "new-age", "ambient", "show-tunes",
    ),
    "Reggae & Caribbean": ("reggae", "dancehall", "dub", "ska"),
    "World": (
        "afrobeat", "british", "french", "german", "indian", "iranian", "malay",
        "swedish", "turkish", "world-music",
    ),
    "Mood & Media": (
        "children", "kids", "comedy", "disney", "anime", "sad", "romance",
        "sleep", "study", "chill", "party",
    ),
}
GENRE_FAMILIES: tuple[str, ...] = tuple(sorted(GENRE_GROUPS))

MATCH_METHODS: tuple[str, ...] = ("exact", "split", "workers", "nominee", "fuzzy", "none")
ARTIST_SOURCES: tuple[str, ...] = ("credit", "workers", "nominee", "none")
RECOGNITION_TIERS: tuple[str, ...] = ("A", "B", "C", "none")

# Labels used by KPI and dashboard outputs.
GROUP_RECOGNISED = "Grammy-recognized"
GROUP_OTHER = "Not Grammy-recognized"
UNMATCHED_ARTIST_NAME = "Unmatched / No Artist"
UNCLASSIFIED_GENRE_FAMILY = "Other / Unclassified"

# Raw catalogue contract: 20 source columns, provenance, derived duration.
CATALOGUE_SOURCE_SCHEMA = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()),
])
CATALOGUE_SOURCE_COLUMNS: tuple[str, ...] = tuple(f.name for f in CATALOGUE_SOURCE_SCHEMA.fields)
CATALOGUE_COLUMNS: tuple[str, ...] = CATALOGUE_SOURCE_COLUMNS + ("source_row_index", "duration_min")

# Raw awards contract (nine columns, winner as text).
AWARDS_COLUMNS: tuple[str, ...] = (
    "year", "title", "published_at", "updated_at", "category", "nominee",
    "artist", "workers", "winner",
)
AWARDS_SHEET_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in
     ("year", "title", "published_at", "updated_at", "category", "nominee",
      "artist", "workers", "img", "winner")]
)

AUDIO_FEATURES: tuple[str, ...] = ("danceability", "energy", "valence", "acousticness", "speechiness")

STAR_TABLES: tuple[str, ...] = (
    "dim_artist", "dim_genre", "dim_year", "dim_award_category",
    "fact_track_artist", "fact_grammy_award", "bridge_award_artist",
)

#: What each quality rule measures, and the analytical requirements it serves: R1 popularity of recognised artists, R2
#: their genres, R3 their audio profile over time, R4 the most awarded artists and their place in the catalogue.
RULE_PURPOSES = {
    "DQ-S1": ("Completeness", "R1,R2,R3"),
    "DQ-S2": ("Completeness", "R1,R2,R3"),
    "DQ-S3": ("Validity", "R1"),
    "DQ-S4": ("Validity", "R1"),
    "DQ-S5": ("Validity", "R3"),
    "DQ-S6": ("Completeness", "R2"),
    "DQ-S7": ("Completeness", "R1,R2,R3"),
    "DQ-G1": ("Validity", "R3,R4"),
    "DQ-G2": ("Completeness", "R4"),
    "DQ-G3": ("Validity", "R3,R4"),
    "DQ-G4": ("Completeness", "R4"),
    "DQ-G5": ("Completeness", "R1,R2,R3"),
    "DQ-G6": ("Validity", "R2,R3,R4"),
    "DQ-G7": ("Validity", "R4"),
    "DQ-G8": ("Completeness", "R2"),
    "DQ-G9": ("Completeness", "R4"),
    "DQ-G10": ("Uniqueness", "R1"),
    "DQ-G11": ("Uniqueness", "R1,R2"),
    "DQ-G12": ("Validity", "R1,R2,R3,R4"),
    "DQ-G13": ("Validity", "R1,R2,R3,R4"),
    "DQ-G14": ("Consistency", "R1,R2,R3,R4"),
    "DQ-P1": ("Uniqueness", "R1"),
    "DQ-P2": ("Completeness", "R1,R2"),
    "DQ-P3": ("Validity", "R1"),
    "DQ-P4": ("Validity", "R3"),
    "DQ-P5": ("Validity", "R1,R2"),
    "DQ-P6": ("Validity", "R3,R4"),
    "DQ-P7": ("Completeness", "R4"),
    "DQ-P8": ("Validity", "R3"),
    "DQ-P9": ("Completeness", "R1,R2"),
    "DQ-P10": ("Uniqueness", "R1"),
    "DQ-P11": ("Consistency", "R1,R2,R3"),
    "DQ-P12": ("Completeness", "R1"),
    "DQ-P13": ("Validity", "R1"),
    "DQ-P14": ("Consistency", "R1,R2"),
    "DQ-P15": ("Consistency", "R1"),
    "DQ-P16": ("Consistency", "R2"),
    "DQ-P17": ("Validity", "R2"),
}

"""The film job's rules: which keys mean what, and the output layout.

These values define the job's results and are stated here once, in the
order the job applies them.
"""

from __future__ import annotations

# A page is a feature film when it has a director key, an imdb link and no
# episode count. Keys must match exactly.
DIRECTOR_KEYS = ["Director", "Directed by"]
REQUIRED_KEYS = ["imdb_link"]
EXCLUDED_KEYS = ["No. of episodes"]

# Alternate-title keys folded into one map. Both the hyphen and the en dash
# spelling of McCune-Reischauer occur and both are folded, kept as written.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul",
    "Hebrew", "Hepburn", "Japanese", "Literally", "Mandarin",
    "McCune-Reischauer", "McCune–Reischauer", "Original title", "Polish",
    "Revised Romanization", "Romanized", "Russian", "Simplified",
    "Traditional", "Yiddish",
]
ALT_TITLES = "alt_titles"

# Synonym keys per canonical field, the winning source first and the field's
# own key last. Two production-company keys end in a space.
SYNONYMS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Production company(s)": ["Productioncompany ", "Productioncompanies ", "Production company(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
}

# Merged fields that become string-array columns of the cleaned wiki table.
ARRAY_FIELDS = [
    ("Country", "country"), ("Distributor", "distributor"), ("Producer(s)", "producers"),
    ("Director", "director"), ("Starring", "starring"), ("Cinematography", "cinematography"),
    ("Editor(s)", "editors"), ("Writer(s)", "writers"), ("Composer(s)", "composers"),
    ("Based on", "based_on"), ("Language", "languages"),
    ("Production company(s)", "production_companies_wiki"),
]
BOX_OFFICE, BUDGET, RELEASE_DATE, RUNNING_TIME = "Box office", "Budget", "Release date", "Running time"
TEXT_FIELDS = [BOX_OFFICE, BUDGET, RELEASE_DATE, RUNNING_TIME]

# Merged fields the cleaned table is built from, and what the film table takes
# beside them; pruning one of them as sparse is an error.
NEEDED_FIELDS = [f for f, _ in ARRAY_FIELDS] + TEXT_FIELDS
NEEDED_LINKS = ["url", "imdb_link"]

# Star values that films have rating columns for.
STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Share of null values at or above which a wiki field is dropped as sparse.
SPARSE_THRESHOLD = 0.9

# Catalogue rows kept: adult flag exactly 'False'. Video is true for exactly 'True'.
ADULT_KEEP = "False"
FLAG_VALUES = ["True", "False"]

# Likely wrong matches: wiki release after this date, catalogue before that one.
CONFLICT_WIKI_AFTER = "1996-01-01"
CONFLICT_CATALOG_BEFORE = "1965-01-01"

# The film table: 31 columns in order.
FILM_COLUMNS = [
    "imdb_id", "kaggle_id", "title", "original_title", "tagline", "belongs_to_collection",
    "wikipedia_url", "imdb_link", "runtime", "budget", "revenue", "release_date",
    "popularity", "vote_average", "vote_count", "genres", "original_language", "overview",
    "spoken_languages", "country", "production_companies", "production_countries",
    "distributor", "producers", "director", "starring", "cinematography", "editors",
    "writers", "composers", "based_on",
]

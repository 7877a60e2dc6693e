"""Extract article categories from the site section of an article's URL."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, ltrim, regexp_extract, replace, split, when

# Matches a two-letter state code and a region at the start of a section.
LOCATION_PATTERN = r"\A[a-z]{2}/[a-z-]+"


@dataclass(frozen=True)
class UrlLayout:
    """Delimiters that surround the section in a site's URLs."""

    host_prefix: str = "portal.example/"
    section_end: str = "/noticia"


def extract_url_section(url: Column, layout: UrlLayout) -> Column:
    """Extract the text between the first ``host_prefix`` and the next ``section_end``, or an empty string if absent."""
    return regexp_extract(
        url,
        f"(?s){re.escape(layout.host_prefix)}(.*?){re.escape(layout.section_end)}",
        1,
    )


def extract_location(section: Column) -> Column:
    """Extract the section's ``state/region`` prefix, or an empty string if absent."""
    return regexp_extract(section, LOCATION_PATTERN, 0)


def extract_theme(section: Column) -> Column:
    """Remove all occurrences of the location, then strip leading slashes. Sections with no location are unchanged."""
    location = extract_location(section)
    return when(location == "", section).otherwise(
        ltrim(replace(section, location), lit("/"))
    )


def get_path_segment(path: Column, index: int) -> Column:
    """Return the path segment at a zero-based index, or null if the path is empty or the index is out of range."""
    return when(path != "", get(split(path, "/"), index))

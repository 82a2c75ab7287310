"""Default value aliases and email domains, used when an input folder does not provide its own."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALIAS_TABLE = "value_aliases"
ALIAS_TYPES = {"field_name": "string", "spelling": "string", "canonical": "string"}
DOMAIN_TABLE = "mail_domains"
DOMAIN_TYPES = {"try_order": "bigint", "mail_domain": "string"}

# Either a short list of domains in priority order, or a DataFrame of any size with the ``DOMAIN_TYPES`` schema.
MailDomains = Sequence[str] | DataFrame

# Above this many domains, joining on an address's substrings is cheaper than searching it for each domain.
MAX_LISTED_DOMAINS = 500

# Maps each field to its canonical values and their lowercase aliases.
DEFAULT_ALIASES = {
    "region": {
        "Hà Nội": ("hn", "ha noi", "hà nội"),
        "Hồ Chí Minh": ("hcm", "ho chi minh", "sg", "sài gòn", "sai gon"),
        "Đà Nẵng": ("dn", "da nang", "đà nẵng"),
        "Hải Phòng": ("hp", "hai phong", "hải phòng"),
    },
    "salesperson": {
        "Lê Minh Cường": ("le minh cuong", "le minh cường"),
        "Nguyễn Văn An": ("nguyen van an",),
        "Trần Thị Bình": ("tran thi binh",),
        "Phạm Thị Dung": ("pham thi dung",),
        "Hoàng Văn Em": ("hoang van em",),
    },
    "gender": {"Nam": ("nam", "male", "m"), "Nữ": ("nữ", "nu", "female", "f")},
    "education": {
        "THPT": ("thpt",),
        "Cao đẳng": ("cao đẳng",),
        "Đại học": ("đại học", "đhục"),
        "Thạc sĩ": ("thạc sĩ",),
        "Tiến sĩ": ("tiến sĩ",),
    },
    "membership_tier": {
        "Bronze": ("bronze",),
        "Silver": ("silver",),
        "Gold": ("gold",),
        "Platinum": ("platinum",),
    },
    "movement_type": {
        "IN": ("in", "nhập", "nhập kho", "import"),
        "OUT": ("out", "xuất", "xuất kho", "export"),
        "RETURN": ("return", "trả hàng", "trả ncc"),
        "ADJUSTMENT": ("adjustment", "adj", "điều chỉnh", "kiểm kê"),
    },
}

# Domains used to repair email addresses with a missing @, in priority order.
DEFAULT_MAIL_DOMAINS = ("outlook.com", "company.vn", "gmail.com", "yahoo.com")


def build_alias_table(
    spark: SparkSession, aliases: Mapping[str, Mapping[str, Iterable[str]]]
) -> DataFrame:
    """Flatten a mapping shaped like :data:`DEFAULT_ALIASES` into a lookup table with one row per alias."""
    rows = [
        {"field_name": field, "spelling": spelling, "canonical": canonical}
        for field, values in aliases.items()
        for canonical, spellings in values.items()
        for spelling in spellings
    ]
    # Building from Arrow gives Spark a size estimate, so it can broadcast the table.
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(dict.fromkeys(ALIAS_TYPES, pa.string())))
    )

"""Storage URI parsing as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Root of an abfss URI: the scheme through the first '/' after the authority.
ABFSS_ROOT = r"^(abfss://[^/]+/)"
# Container, storage account and endpoint of an Azure Data Lake / Blob URI.
ABFSS_ACCOUNT = r"abfss://([^@]+)@([^.]+)\.(blob|dfs)\.core\.windows\.net"
# Endpoint host suffixes.
BLOB_HOST = ".blob.core.windows.net"
DFS_HOST = ".dfs.core.windows.net"
# A data-file reference to an account on either endpoint, as found in metadata JSON.
BLOB_REF = r"@[^.]+\.blob\.core\.windows\.net"
DFS_REF = r"@[^.]+\.dfs\.core\.windows\.net"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_or(c, pattern: str, group: int, default) -> Column:
    """Group ``group`` of the first match of ``pattern``, else ``default``."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group)).otherwise(default)


def abfss_root(c) -> Column:
    """``abfss://authority/`` of a URI, NULL when there is none."""
    return extract_or(c, ABFSS_ROOT, 1, F.lit(None).cast("string"))


def storage_parts(c) -> dict[str, Column]:
    """Root prefix, container, account and endpoint; the last three default to ``'unknown'``."""
    return {
        "root_prefix": abfss_root(c),
        "container": extract_or(c, ABFSS_ACCOUNT, 1, F.lit("unknown")),
        "storage_account": extract_or(c, ABFSS_ACCOUNT, 2, F.lit("unknown")),
        "endpoint": extract_or(c, ABFSS_ACCOUNT, 3, F.lit("unknown")),
    }


def blob_twin(c) -> Column:
    """The same URI on the blob endpoint."""
    return F.replace(_col(c), F.lit(DFS_HOST), F.lit(BLOB_HOST))


def scheme(c) -> Column:
    """Text before the first ``'://'``, NULL when there is none."""
    c = _col(c)
    pos = F.locate("://", c)
    return F.when(pos > 0, F.substring(c, F.lit(1), pos - 1))

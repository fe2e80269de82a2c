"""File access from executor tasks, where the Hadoop file system client is unavailable."""

import re
import sys
from urllib.parse import quote

from pyarrow.fs import FileSystem

from basketwise.functions.parallel import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])


def open_store(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute, percent-encoded Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))

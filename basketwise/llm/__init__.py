"""Text preprocessing for language model training: extract, filter, deduplicate, tokenize and pack.

The rest of the library does not depend on this subpackage.
"""

import sys

from basketwise.functions.parallel import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])

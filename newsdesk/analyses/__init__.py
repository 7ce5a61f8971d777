"""Editorial and operational analyses, implemented as DataFrame transformations.

Article analyses accept both raw input (with string dates) and cleaned input. Duplicate rows are
counted, desk names are matched exactly unless stated otherwise, and `''` is a valid desk name.
"""

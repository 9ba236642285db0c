"""Feed quality and transit service reports, implemented as DataFrame transformations."""

"""Patient history across roster exports and identity resolution across MRNs."""

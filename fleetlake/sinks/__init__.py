"""Writers that stage their output first, so that a failed run never corrupts a published table."""

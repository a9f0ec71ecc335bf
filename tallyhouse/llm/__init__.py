"""Text preprocessing for language model training. See README.md in this directory for an overview.

The rest of the library does not depend on this package.
"""

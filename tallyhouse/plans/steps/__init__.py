"""Individual pipeline steps, each run in isolation over a whole feed.

Use these to debug how a row was transformed. Most return a step's input alongside its output, with the
record's lineage (source file and row number).
"""

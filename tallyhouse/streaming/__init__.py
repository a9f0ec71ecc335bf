"""Structured Streaming jobs that keep warehouse tables up to date as data arrives.

Each job is returned as a configured `DataStreamWriter`. Add a trigger and start it, or pass it to
`run_available_now` to process the available data and stop. Each job resumes from its checkpoint in the
warehouse folder.
"""

"""DataFrame-to-DataFrame operators of the sync, diff, merge, report and publish steps."""

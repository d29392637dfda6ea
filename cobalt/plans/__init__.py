"""The analyses: trips, ledger, zone graph and log streams, each a function of a session and an input folder."""

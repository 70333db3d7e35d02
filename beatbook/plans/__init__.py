"""The warehouse models, from staged rows to marts, and the jobs that build, audit and snapshot them."""

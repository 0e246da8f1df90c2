"""DataFrame-in, DataFrame-out operators of the cytometry jobs and reports."""

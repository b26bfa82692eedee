"""Training-data preparation: tokenizing, packing, scoring and de-duplicating
large text collections. Each module holds one operator and the job that applies
it to a whole table."""

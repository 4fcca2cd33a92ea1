"""ML alternatives to the manually weighted score, fixed bands and median imputation."""

"""End-to-end jobs: the sales report and the two shipping-label datasets."""

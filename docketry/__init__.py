"""docketry: Spark jobs for court-opinion corpora and the forum comments about them.

The package turns stored crawls of case-law sites into ordered opinion corpora,
cleans and tokenizes opinion text, links supreme-court opinions to the appeal
opinions they review by trial-court docket, merges annotators' outcome labels,
trains and applies text classifiers, clusters opinions by TF-IDF and reports
comment rates by group.  Every job is a function from DataFrames to DataFrames
(or MLlib models), so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]

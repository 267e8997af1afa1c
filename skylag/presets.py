"""Default airports, year and bounds for the standard reports and named queries."""

FOCUS_AIRPORT = "SFO"
MAIN_HUB = "ORD"
EAST_COAST = ("IAD", "DCA", "ATL", "BWI", "BOS", "JFK")

# The year used to build the route network, and the first year of the models' test set.
STUDY_YEAR = 2008

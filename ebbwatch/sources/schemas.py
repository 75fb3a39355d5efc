"""Schemas for the account snapshot and the streaming input tables."""

from __future__ import annotations

# Snapshot columns as (short name, data type, long name). Export files may use either name.
SNAPSHOT_COLUMNS = (
    ("customerid", "bigint", "CustomerID"),
    ("churndep", "string", "Churn"),
    ("revenue", "double", "MonthlyRevenue"),
    ("mou", "double", "MonthlyMinutes"),
    ("recchrge", "double", "TotalRecurringCharge"),
    ("directas", "double", "DirectorAssistedCalls"),
    ("overage", "double", "OverageMinutes"),
    ("roam", "double", "RoamingCalls"),
    ("changem", "double", "PercChangeMinutes"),
    ("changer", "double", "PercChangeRevenues"),
    ("dropvce", "double", "DroppedCalls"),
    ("blckvce", "double", "BlockedCalls"),
    ("unansvce", "double", "UnansweredCalls"),
    ("dropblk", "double", "DroppedBlockedCalls"),
    ("callfwdv", "double", "CallForwardingCalls"),
    ("callwait", "double", "CallWaitingCalls"),
    ("threeway", "double", "ThreewayCalls"),
    ("mourec", "double", "ReceivedCalls"),
    ("outcalls", "double", "OutboundCalls"),
    ("incalls", "double", "InboundCalls"),
    ("peakvce", "double", "PeakCallsInOut"),
    ("offpeakvce", "double", "OffPeakCallsInOut"),
    ("custcare", "int", "CustomerCareCalls"),
    ("retcalls", "int", "RetentionCalls"),
    ("retaccpt", "int", "RetentionOffersAccepted"),
    ("madecall", "int", "MadeCallToRetentionTeam"),
    ("months", "int", "MonthsInService"),
    ("uniqsubs", "int", "UniqueSubs"),
    ("actvsubs", "int", "ActiveSubs"),
    ("eqpdays", "int", "CurrentEquipmentDays"),
    ("phones", "int", "Handsets"),
    ("models", "int", "HandsetModels"),
    ("age1", "int", "AgeHH1"),
    ("age2", "int", "AgeHH2"),
    ("income", "int", "IncomeGroup"),
    ("refs", "int", "ReferralsMadeBySubscriber"),
    ("adj_credit", "int", "AdjustmentsToCreditRating"),
    ("lor", "int", None),
    ("hnd_price", "string", "HandsetPrice"),
    ("refurb_new", "string", "HandsetRefurbished"),
    ("webcap", "string", "HandsetWebCapable"),
    ("truck", "string", "TruckOwner"),
    ("rv", "string", "RVOwner"),
    ("ownrent", "string", "Homeownership"),
    ("mailorder", "string", "BuysViaMailOrder"),
    ("forgntvl", "string", "NonUSTravel"),
    ("creditcd", "string", "HasCreditCard"),
    ("kid0_2", "string", "ChildrenInHH"),
    ("mailres", "string", "RespondsToMailOffers"),
    ("mailord", "string", "OptOutMailings"),
    ("pcown", "string", "OwnsComputer"),
    ("newcelly", "string", "NewCellphoneUser"),
    ("newcelln", "string", "NotNewCellphoneUser"),
    ("mtrcycle", "string", "OwnsMotorcycle"),
    ("asl_flag", "string", None),
    ("area", "string", "ServiceArea"),
    ("crclscod", "string", "CreditRating"),
    ("prizm_social_one", "string", "PrizmCode"),
    ("occup", "string", "Occupation"),
    ("marital", "string", "MaritalStatus"),
    ("dwlltype", "string", None),
)

SHORT_NAMES = {long.lower(): short for short, _, long in SNAPSHOT_COLUMNS if long}
SHORT_NAMES["churnlabel"] = "churndep"

STREAM_SCHEMAS = {
    "scored_cohorts": """
        score_id bigint, customerid bigint, cohort int, scored_at timestamp, area string,
        months int, revenue double, mou double, recchrge double, overage double, changem double,
        eqpdays int, custcare int, dropvce double, peakvce double, offpeakvce double,
        outcalls double, incalls double, retcalls int, uniqsubs int, income int, madecall int,
        raw_score double, churn_score double, baseline_score double, churn_90d int
    """,
    "score_feed": """
        event_id bigint, deployment string, customerid bigint, scored_at timestamp,
        received_at timestamp, churn_score double
    """,
    "churn_notices": """
        notice_id bigint, customerid bigint, churned_at timestamp, reported_at timestamp,
        remark string
    """,
    "usage_events": """
        event_id bigint, customerid bigint, started_at timestamp, received_at timestamp,
        kind string, outcome string, duration_s int, charge_cents int, agent_note string
    """,
}

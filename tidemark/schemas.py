"""Fixed table layouts of the sync and load targets.

Every schema here is declared once and drives projection, coercion and the
constraint checks.  String columns carry their declared length, counted in
UTF-16 code units, in the field metadata under ``max_length``; unbounded
text columns have none.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
}

_ITEM = re.compile(r"^(\w+) (\w+)(?:\((\d+)\))?( NOT NULL)?$")


def parse_layout(text: str) -> T.StructType:
    """Build a ``StructType`` from ``name type(len) [NOT NULL]`` items joined by commas."""
    fields = []
    for item in (part.strip() for part in text.split(",")):
        if not item:
            continue
        match = _ITEM.match(item)
        if match is None:
            raise ValueError(f"bad column declaration: {item!r}")
        name, type_name, length, not_null = match.groups()
        metadata = {"max_length": int(length)} if length else {}
        fields.append(T.StructField(name, _TYPES[type_name], not_null is None, metadata))
    return T.StructType(fields)


def max_length(field: T.StructField) -> int | None:
    """Declared length of a string column, or None when it is unbounded."""
    return field.metadata.get("max_length")


# File-version table: the 42 feed columns in feed order, then the stored object URL.
CONTENT_VERSION = parse_layout(
    """
    Id string(18) NOT NULL, ContentDocumentId string(18), IsLatest boolean, ContentUrl string(1333),
    ContentBodyId string(18), VersionNumber string(20), Title string(255), Description string(1000),
    ReasonForChange string(1000), SharingOption string(255), SharingPrivacy string(255),
    PathOnClient string(500), RatingCount int, IsDeleted boolean, ContentModifiedDate timestamp_ntz,
    ContentModifiedById string(18), PositiveRatingCount int, NegativeRatingCount int,
    FeaturedContentBoost int, FeaturedContentDate timestamp_ntz, OwnerId string(18),
    CreatedById string(18), CreatedDate timestamp_ntz, LastModifiedById string(18),
    LastModifiedDate timestamp_ntz, SystemModstamp timestamp_ntz, TagCsv string(2000),
    FileType string(20), PublishStatus string(255), ContentSize int, FileExtension string(40),
    FirstPublishLocationId string(18), Origin string(255), NetworkId string(18),
    ContentLocation string(255), TextPreview string(255), ExternalDocumentInfo1 string(1000),
    ExternalDocumentInfo2 string(1000), Checksum string(50), IsMajorVersion boolean,
    IsAssetEnabled boolean, VersionDataUrl string(255), AzureBlobUrl string(1000)
    """
)

# The version change feed as delivered: the first 42 columns, stamp as epoch milliseconds.
VERSION_FEED = T.StructType(
    [
        T.StructField(f.name, T.LongType(), True) if f.name == "SystemModstamp"
        else T.StructField(f.name, f.dataType, True, f.metadata)
        for f in CONTENT_VERSION.fields
        if f.name != "AzureBlobUrl"
    ]
)

# Document-to-entity link table.
CONTENT_DOCUMENT_LINK = parse_layout(
    """
    Id string(18) NOT NULL, LinkedEntityId string(18), ContentDocumentId string(18),
    IsDeleted boolean, SystemModstamp timestamp_ntz, ShareType string, Visibility string
    """
)

# The link change feed as delivered: stamp is epoch milliseconds as text.
LINK_FEED = T.StructType(
    [
        T.StructField(f.name, T.StringType(), True) if f.name == "SystemModstamp"
        else T.StructField(f.name, f.dataType, True, f.metadata)
        for f in CONTENT_DOCUMENT_LINK.fields
    ]
)

LINK_COLUMNS = [f.name for f in CONTENT_DOCUMENT_LINK.fields]

# Stored source offset per feed.
SYNC_STATE = parse_layout(
    """
    StateName string(50) NOT NULL, LastRecordId string(18), LastSystemModstamp timestamp,
    LastUpdatedDateTime timestamp
    """
)

# Typed contact table, the bulk-load target: 113 string, 34 double, 28 timestamp,
# 11 boolean and 1 int column, in this fixed order.
CONTACT = parse_layout(
    """
    Id string(18) NOT NULL, IsDeleted boolean, MasterRecordId string(18), AccountId string(18),
    LastName string(80), FirstName string(40), Salutation string(255), MiddleName string(40),
    Suffix string(40), Name string(121), OtherStreet string(255), OtherCity string(40),
    OtherState string(80), OtherPostalCode string(20), OtherCountry string(80),
    OtherStateCode string(255), OtherCountryCode string(255), OtherLatitude double,
    OtherLongitude double, OtherGeocodeAccuracy string(255), OtherAddress string,
    MailingStreet string(255), MailingCity string(40), MailingState string(80),
    MailingPostalCode string(20), MailingCountry string(80), MailingStateCode string(255),
    MailingCountryCode string(255), MailingLatitude double, MailingLongitude double,
    MailingGeocodeAccuracy string(255), MailingAddress string, Phone string(40), Fax string(40),
    MobilePhone string(40), HomePhone string(40), OtherPhone string(40), AssistantPhone string(40),
    ReportsToId string(18), Email string(80), Title string(128), Department string(80),
    AssistantName string(40), LeadSource string(255), Birthdate timestamp_ntz, Description string,
    OwnerId string(18), HasOptedOutOfEmail boolean, HasOptedOutOfFax boolean, DoNotCall boolean,
    ActionCadenceId string(18), ActionCadenceAssigneeId string(18), ActionCadenceState string(255),
    ScheduledResumeDateTime timestamp_ntz, ActiveTrackerCount int, CreatedDate timestamp_ntz,
    CreatedById string(18), LastModifiedDate timestamp_ntz, LastModifiedById string(18),
    SystemModstamp timestamp_ntz, LastActivityDate timestamp_ntz, LastCURequestDate timestamp_ntz,
    LastCUUpdateDate timestamp_ntz, LastViewedDate timestamp_ntz, LastReferencedDate timestamp_ntz,
    EmailBouncedReason string(255), EmailBouncedDate timestamp_ntz, IsEmailBounced boolean,
    PhotoUrl string(255), Jigsaw string(20), JigsawContactId string(20),
    FirstCallDateTime timestamp_ntz, FirstEmailDateTime timestamp_ntz, Pronouns string(255),
    GenderIdentity string(255), ActivityMetricId string(18), ContactSource string(255),
    TitleType string(255), DepartmentGroup string(255), BuyerAttributes string,
    pi__Needs_Score_Synced__c boolean, pi__Pardot_Last_Scored_At__c timestamp_ntz,
    pi__campaign__c string(255), pi__comments__c string, pi__conversion_date__c timestamp_ntz,
    pi__conversion_object_name__c string(255), pi__conversion_object_type__c string(255),
    pi__created_date__c timestamp_ntz, pi__first_activity__c timestamp_ntz,
    pi__first_search_term__c string(255), pi__first_search_type__c string(255),
    pi__first_touch_url__c string, pi__grade__c string(10), pi__last_activity__c timestamp_ntz,
    pi__notes__c string, pi__pardot_hard_bounced__c boolean, pi__score__c double,
    pi__url__c string(255), pi__utm_campaign__c string(255), pi__utm_content__c string(255),
    pi__utm_medium__c string(255), pi__utm_source__c string(255), pi__utm_term__c string(255),
    Last_Funded__c timestamp_ntz, Last_Reassign_Date__c timestamp_ntz,
    Last_Refresh_Date__c timestamp_ntz, Last_Submission__c timestamp_ntz,
    Loan_Submissions_All_Time__c double, NMLS_ID__c string(255), Ownership_Lock_Date__c timestamp_ntz,
    Submissions_Last_30__c double, Type__c string(1300), nvb_Email_Flags__c string,
    nvb_Email_Result__c string(255), nvb_Email_Status__c string(255),
    nvb_Last_Email_Check__c timestamp_ntz, Ownership_Status__c string(1300),
    nvb_Email_Check__c string(1300), Broker_Approved_Date__c timestamp_ntz, Do_Not_Email__c boolean,
    Modex_12_Months_Average_Monthly__c double, Modex_12_Months_Average__c double,
    Modex_12_Months_Count__c double, Modex_12_Months_Sum__c double,
    Modex_Branch_NMLS_Id__c string(255), Modex_Company_NMLS_Id__c string(255),
    Modex_Company_Name__c string(255), Modex_Company_Website__c string(255),
    Modex_Current_Job__c string(255), Modex_Employer_Name__c string(255),
    Modex_Facebook__c string(255), Modex_Financial_Services_History__c string(255),
    Modex_ID__c string(255), Modex_Jobs_within_10_years__c string(255),
    Modex_Linkedin__c string(255), Modex_Office_Phone__c string(40), Modex_Other_Email__c string(80),
    Modex_Other_Phone__c string(40), Modex_Personal_Email__c string(80), Modex_Score__c double,
    Modex_Transaction_Summary__c string(255), Modex_Twitter__c string(255),
    Modex_Type__c string(255), Modex_URL__c string(255), Modex_Work_Email__c string(80),
    Modex_Zillow__c string(255), Funded_Last_365__c double, pi_Weekly_Greeting__c string,
    Capitalization_Issue__c boolean, Phone_Check__c string(1300), Primary_Campaign__c string(255),
    Connects__c double, Last_Connect__c timestamp_ntz, Non_QM_Avg_Loan_Last_12__c double,
    Non_QM_Percent_of_Total__c double, Non_QM_Units_Last_12__c double,
    Non_QM_Volume_Last_12__c double, Lexi_s_Thoughts__c string, Lexi_Score_Number__c double,
    Case_Safe_ID__c string(1300), Submissions_Last_365__c double, Volume_Rank_LO__c double,
    Volume_Score_Loan_Originator__c double, Volume_Last_365__c double,
    Dialpad__IsCreatedFromDialpad__c boolean, Dialpad__Powerdialer_Assigned_List__c string(1000),
    Dialpad__Powerdialer_Dialed_List__c string(1000),
    Dialpad__Powerdialer_Last_Dialed_via__c string(18), Dialpad__Timezone__c string(255),
    Dialpad__TotalNumberOfTimesDialed__c double, Distance__c double, Zoho_LO_ID__c string(255),
    Last_Score_Calculation_Date__c timestamp_ntz, LexiScoreVersion__c string(5),
    Top_Lender__c string(255), Top_Lender_Volume__c double, Pull_Through__c double,
    epbLexiScore__c double, Follow_Up_Date__c timestamp_ntz, Powerdial__c boolean,
    Total_Funded__c double, Total_Funded_Units__c double, Total_Submissions__c double,
    Knowledge_Rating__c double, Preparedness_Rating__c double, Responsiveness_Rating__c double,
    MCAE_Company_Name__c string(1300)
    """
)

CONTACT_COLUMNS = [f.name for f in CONTACT.fields]

# Names of the sync state rows of the two feeds.
VERSION_FEED_NAME = "ContentVersionSync"
LINK_FEED_NAME = "ContentDocumentLinkSync"

# Fallback watermark when a feed has no stored stamp.
DEFAULT_INITIAL_STAMP = "2024-01-01T00:00:00Z"

# Seed watermarks registered when the sync tables are set up.
SEED_WATERMARKS = [
    (VERSION_FEED_NAME, "2025-06-15T04:00:00Z"),
    (LINK_FEED_NAME, "2024-01-01T04:00:00Z"),
]


def all_strings(schema: T.StructType) -> T.StructType:
    """The same column names, every column a nullable string (a CSV export's shape)."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])

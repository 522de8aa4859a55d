WITH rows_ AS (SELECT nullif(Id, '') AS Id, * EXCLUDE (Id) FROM contact_export),
cells AS (UNPIVOT (SELECT Id AS row_id, "Id", "MasterRecordId", "AccountId", "LastName", "FirstName", "Salutation", "MiddleName", "Suffix", "Name", "OtherStreet", "OtherCity", "OtherState", "OtherPostalCode", "OtherCountry", "OtherStateCode", "OtherCountryCode", "OtherGeocodeAccuracy", "MailingStreet", "MailingCity", "MailingState", "MailingPostalCode", "MailingCountry", "MailingStateCode", "MailingCountryCode", "MailingGeocodeAccuracy", "Phone", "Fax", "MobilePhone", "HomePhone", "OtherPhone", "AssistantPhone", "ReportsToId", "Email", "Title", "Department", "AssistantName", "LeadSource", "OwnerId", "ActionCadenceId", "ActionCadenceAssigneeId", "ActionCadenceState", "CreatedById", "LastModifiedById", "EmailBouncedReason", "PhotoUrl", "Jigsaw", "JigsawContactId", "Pronouns", "GenderIdentity", "ActivityMetricId", "ContactSource", "TitleType", "DepartmentGroup", "pi__campaign__c", "pi__conversion_object_name__c", "pi__conversion_object_type__c", "pi__first_search_term__c", "pi__first_search_type__c", "pi__grade__c", "pi__url__c", "pi__utm_campaign__c", "pi__utm_content__c", "pi__utm_medium__c", "pi__utm_source__c", "pi__utm_term__c", "NMLS_ID__c", "Type__c", "nvb_Email_Result__c", "nvb_Email_Status__c", "Ownership_Status__c", "nvb_Email_Check__c", "Modex_Branch_NMLS_Id__c", "Modex_Company_NMLS_Id__c", "Modex_Company_Name__c", "Modex_Company_Website__c", "Modex_Current_Job__c", "Modex_Employer_Name__c", "Modex_Facebook__c", "Modex_Financial_Services_History__c", "Modex_ID__c", "Modex_Jobs_within_10_years__c", "Modex_Linkedin__c", "Modex_Office_Phone__c", "Modex_Other_Email__c", "Modex_Other_Phone__c", "Modex_Personal_Email__c", "Modex_Transaction_Summary__c", "Modex_Twitter__c", "Modex_Type__c", "Modex_URL__c", "Modex_Work_Email__c", "Modex_Zillow__c", "Phone_Check__c", "Primary_Campaign__c", "Case_Safe_ID__c", "Dialpad__Powerdialer_Assigned_List__c", "Dialpad__Powerdialer_Dialed_List__c", "Dialpad__Powerdialer_Last_Dialed_via__c", "Dialpad__Timezone__c", "Zoho_LO_ID__c", "LexiScoreVersion__c", "Top_Lender__c", "MCAE_Company_Name__c" FROM rows_) ON "Id", "MasterRecordId", "AccountId", "LastName", "FirstName", "Salutation", "MiddleName", "Suffix", "Name", "OtherStreet", "OtherCity", "OtherState", "OtherPostalCode", "OtherCountry", "OtherStateCode", "OtherCountryCode", "OtherGeocodeAccuracy", "MailingStreet", "MailingCity", "MailingState", "MailingPostalCode", "MailingCountry", "MailingStateCode", "MailingCountryCode", "MailingGeocodeAccuracy", "Phone", "Fax", "MobilePhone", "HomePhone", "OtherPhone", "AssistantPhone", "ReportsToId", "Email", "Title", "Department", "AssistantName", "LeadSource", "OwnerId", "ActionCadenceId", "ActionCadenceAssigneeId", "ActionCadenceState", "CreatedById", "LastModifiedById", "EmailBouncedReason", "PhotoUrl", "Jigsaw", "JigsawContactId", "Pronouns", "GenderIdentity", "ActivityMetricId", "ContactSource", "TitleType", "DepartmentGroup", "pi__campaign__c", "pi__conversion_object_name__c", "pi__conversion_object_type__c", "pi__first_search_term__c", "pi__first_search_type__c", "pi__grade__c", "pi__url__c", "pi__utm_campaign__c", "pi__utm_content__c", "pi__utm_medium__c", "pi__utm_source__c", "pi__utm_term__c", "NMLS_ID__c", "Type__c", "nvb_Email_Result__c", "nvb_Email_Status__c", "Ownership_Status__c", "nvb_Email_Check__c", "Modex_Branch_NMLS_Id__c", "Modex_Company_NMLS_Id__c", "Modex_Company_Name__c", "Modex_Company_Website__c", "Modex_Current_Job__c", "Modex_Employer_Name__c", "Modex_Facebook__c", "Modex_Financial_Services_History__c", "Modex_ID__c", "Modex_Jobs_within_10_years__c", "Modex_Linkedin__c", "Modex_Office_Phone__c", "Modex_Other_Email__c", "Modex_Other_Phone__c", "Modex_Personal_Email__c", "Modex_Transaction_Summary__c", "Modex_Twitter__c", "Modex_Type__c", "Modex_URL__c", "Modex_Work_Email__c", "Modex_Zillow__c", "Phone_Check__c", "Primary_Campaign__c", "Case_Safe_ID__c", "Dialpad__Powerdialer_Assigned_List__c", "Dialpad__Powerdialer_Dialed_List__c", "Dialpad__Powerdialer_Last_Dialed_via__c", "Dialpad__Timezone__c", "Zoho_LO_ID__c", "LexiScoreVersion__c", "Top_Lender__c", "MCAE_Company_Name__c" INTO NAME "column" VALUE value),
limits("column", max_length) AS (VALUES ('Id', 18), ('MasterRecordId', 18), ('AccountId', 18), ('LastName', 80), ('FirstName', 40), ('Salutation', 255), ('MiddleName', 40), ('Suffix', 40), ('Name', 121), ('OtherStreet', 255), ('OtherCity', 40), ('OtherState', 80), ('OtherPostalCode', 20), ('OtherCountry', 80), ('OtherStateCode', 255), ('OtherCountryCode', 255), ('OtherGeocodeAccuracy', 255), ('MailingStreet', 255), ('MailingCity', 40), ('MailingState', 80), ('MailingPostalCode', 20), ('MailingCountry', 80), ('MailingStateCode', 255), ('MailingCountryCode', 255), ('MailingGeocodeAccuracy', 255), ('Phone', 40), ('Fax', 40), ('MobilePhone', 40), ('HomePhone', 40), ('OtherPhone', 40), ('AssistantPhone', 40), ('ReportsToId', 18), ('Email', 80), ('Title', 128), ('Department', 80), ('AssistantName', 40), ('LeadSource', 255), ('OwnerId', 18), ('ActionCadenceId', 18), ('ActionCadenceAssigneeId', 18), ('ActionCadenceState', 255), ('CreatedById', 18), ('LastModifiedById', 18), ('EmailBouncedReason', 255), ('PhotoUrl', 255), ('Jigsaw', 20), ('JigsawContactId', 20), ('Pronouns', 255), ('GenderIdentity', 255), ('ActivityMetricId', 18), ('ContactSource', 255), ('TitleType', 255), ('DepartmentGroup', 255), ('pi__campaign__c', 255), ('pi__conversion_object_name__c', 255), ('pi__conversion_object_type__c', 255), ('pi__first_search_term__c', 255), ('pi__first_search_type__c', 255), ('pi__grade__c', 10), ('pi__url__c', 255), ('pi__utm_campaign__c', 255), ('pi__utm_content__c', 255), ('pi__utm_medium__c', 255), ('pi__utm_source__c', 255), ('pi__utm_term__c', 255), ('NMLS_ID__c', 255), ('Type__c', 1300), ('nvb_Email_Result__c', 255), ('nvb_Email_Status__c', 255), ('Ownership_Status__c', 1300), ('nvb_Email_Check__c', 1300), ('Modex_Branch_NMLS_Id__c', 255), ('Modex_Company_NMLS_Id__c', 255), ('Modex_Company_Name__c', 255), ('Modex_Company_Website__c', 255), ('Modex_Current_Job__c', 255), ('Modex_Employer_Name__c', 255), ('Modex_Facebook__c', 255), ('Modex_Financial_Services_History__c', 255), ('Modex_ID__c', 255), ('Modex_Jobs_within_10_years__c', 255), ('Modex_Linkedin__c', 255), ('Modex_Office_Phone__c', 40), ('Modex_Other_Email__c', 80), ('Modex_Other_Phone__c', 40), ('Modex_Personal_Email__c', 80), ('Modex_Transaction_Summary__c', 255), ('Modex_Twitter__c', 255), ('Modex_Type__c', 255), ('Modex_URL__c', 255), ('Modex_Work_Email__c', 80), ('Modex_Zillow__c', 255), ('Phone_Check__c', 1300), ('Primary_Campaign__c', 255), ('Case_Safe_ID__c', 1300), ('Dialpad__Powerdialer_Assigned_List__c', 1000), ('Dialpad__Powerdialer_Dialed_List__c', 1000), ('Dialpad__Powerdialer_Last_Dialed_via__c', 18), ('Dialpad__Timezone__c', 255), ('Zoho_LO_ID__c', 255), ('LexiScoreVersion__c', 5), ('Top_Lender__c', 255), ('MCAE_Company_Name__c', 1300)),
long_ AS (
  SELECT row_id AS Id, 'too_long' AS kind, c."column", count(*) AS n_rows, CAST(max((length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))) AS INTEGER) AS max_length
  FROM cells c JOIN limits l USING ("column") WHERE (length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) > l.max_length
  GROUP BY row_id, c."column"
)
SELECT NULL AS Id, 'null_key' AS kind, NULL AS "column", count(*) AS n_rows, CAST(NULL AS INTEGER) AS max_length
FROM rows_ WHERE Id IS NULL HAVING count(*) > 0
UNION ALL
SELECT Id, 'duplicate_in_input', NULL, count(*), NULL FROM rows_ WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) > 1
UNION ALL
SELECT Id, 'exists_in_target', NULL, count(*), NULL FROM rows_ WHERE Id IN (SELECT Id FROM contacts) GROUP BY Id
UNION ALL
SELECT * FROM long_
